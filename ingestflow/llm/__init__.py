"""Operators for preparing language-model training data: cleaning, de-duplicating, mixing and packing."""
