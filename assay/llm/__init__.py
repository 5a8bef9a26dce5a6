"""Preparation of text corpora for training: scoring, de-duplication, mixing and packing."""
