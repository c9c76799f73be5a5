"""Spark operators that prepare text for training language models."""
