"""Training data preparation for language models: filtering, deduplication, scoring, packing and file formats."""
