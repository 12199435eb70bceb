"""Preparation of language-model training data: deduplication, filtering, mixing and encoding at corpus scale."""
