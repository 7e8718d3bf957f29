"""Preparation of text corpora for language-model training: search, de-duplication, mixing, tokens and packing."""
