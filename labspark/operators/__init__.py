"""DataFrame-to-DataFrame operators: latest-row lookups, series windows, reshapes,
chart tables, region joins, object-table maintenance and models."""
