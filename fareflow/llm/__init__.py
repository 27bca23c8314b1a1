"""Preparation of text corpora for language-model training: search, cleaning, scoring, encoding and packing."""
