"""Continuous jobs over passages arriving as files."""
