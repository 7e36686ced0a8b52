"""Preparation of language-model training text: tokens, duplicates, leaks, formats and archives."""
