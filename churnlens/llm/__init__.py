"""Operators for preparing language-model training data: dedup, filtering, tokenising, packing, scoring, search."""
