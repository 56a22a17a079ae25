"""Operators that prepare large text and vector corpora for language-model training."""
