"""Operators that clean, filter and pack text corpora for language-model training."""
