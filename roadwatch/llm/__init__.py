"""Operators for preparing large text, page and embedding collections for model training."""
