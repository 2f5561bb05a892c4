"""Operators that prepare text, pages, conversations and embeddings as training data."""
