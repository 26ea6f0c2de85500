"""Predefined queries over a snapshot folder, each a function of ``(spark, folder)``.

A plan that writes runs its job on a scratch copy in the cluster's shared folder and returns the
job's output, so the snapshot is never modified. ``sql/`` contains DuckDB reference queries for the
exact results, and the tests compare the two implementations.
"""
