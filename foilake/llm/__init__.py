"""Operators that prepare text and web archives as training data for language models."""
