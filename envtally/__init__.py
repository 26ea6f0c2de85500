"""Usage telemetry for shared Python environments, built on Spark.

Import logs are aggregated into two tables: sessions (one per UTC day, environment and user) and
the packages each session imported. Reports, analyses and models are built on these tables.
"""

__version__ = "0.1.0"
