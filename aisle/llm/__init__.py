"""Operators for preparing language-model training text: extraction, filtering, de-duplication, packing."""
