"""Preparing text corpora for training language models: cleaning, de-duplication, tokens, scoring and packing."""
