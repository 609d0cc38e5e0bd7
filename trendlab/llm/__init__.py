"""Operators for preparing language-model training data, and their jobs over a folder of tables."""
