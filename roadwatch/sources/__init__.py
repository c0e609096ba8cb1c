"""Readers of the passage log, the camera files and the stored state dump."""
