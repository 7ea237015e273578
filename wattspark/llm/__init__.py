"""Preparation of text corpora for training language models: counting and
packing tokens, duplicates, decontamination, filters, formatting and files."""
