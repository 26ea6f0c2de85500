"""Readers and writers: log trees, dumps, allowlists, the store and SQL databases."""
