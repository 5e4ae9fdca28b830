"""Operators that turn a table of raw documents into language-model training data."""
