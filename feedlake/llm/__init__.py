"""Operators for preparing and examining text corpora for language models."""
