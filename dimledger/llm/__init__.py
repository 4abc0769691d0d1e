"""Preparing text corpora for training language models: deduplication, filtering, scoring,
tokenised output, packing and vector search, each as a Spark job over whole tables."""
