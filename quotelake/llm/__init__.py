"""Preparation of text corpora for language-model training: quality, duplicates, labels and mixing."""
