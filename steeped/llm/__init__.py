"""Operators for preparing language-model training data from text, pages and vectors."""
