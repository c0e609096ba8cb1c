"""End-to-end jobs over a folder of input tables, the interval job and its store."""
