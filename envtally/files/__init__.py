"""Shared storage utilities: paths, intermediate results and versioned output."""
