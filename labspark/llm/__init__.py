"""Preparing training text for language models: duplicates, personal data, toxicity,
quality, tokens, packing, archives and nearest vectors, each as a Spark job."""
