"""Analyses of users, environments and packages."""
