"""Operators and jobs that prepare text for training language models."""
