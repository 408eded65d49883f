"""Jobs over the lab's tables, each a function of (spark, data_dir) returning a DataFrame."""
