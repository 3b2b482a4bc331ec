"""Operators for preparing language-model training data from a corpus of documents."""
