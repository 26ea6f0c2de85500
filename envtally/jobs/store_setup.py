"""Set up a store for SQL access."""

import re

from pyspark.sql import DataFrame, SparkSession

from envtally.reports.views import VIEWS, create_views
from envtally.sources.catalog import create_database
from envtally.sources.store import TABLES, Store


def set_up_store(spark: SparkSession, root: str, database: str | None = None) -> Store:
    """Create any missing tables and create or replace the views. Existing data is preserved.

    Tables and views are registered in the catalog under ``database``, which by default is named
    after the store's folder.
    """
    store = Store(spark, root)
    database = database or re.sub(r"\W", "_", store.root.name, flags=re.ASCII).lower()
    create_database(spark, database, f"{store.root.uri}/catalog")
    store.register(database)
    create_views(spark, database)
    return store


def run_sql(store: Store, query: str) -> DataFrame:
    """Run a query that uses unqualified table and view names against a registered store."""
    catalog = store.spark.catalog
    previous_database = catalog.currentDatabase()
    catalog.setCurrentDatabase(f"`{store.database}`")
    try:
        return store.spark.sql(query)
    finally:
        catalog.setCurrentDatabase(previous_database)


def count_relation_rows(store: Store) -> DataFrame:
    """Return the row count of each table and view in a registered store, queried through SQL."""
    relation_kinds = {**dict.fromkeys(TABLES, "table"), **dict.fromkeys(VIEWS, "view")}
    count_queries = (
        f"SELECT '{name}' AS relation_name, '{kind}' AS kind, count(*) AS row_count "
        f"FROM `{store.database}`.{name}"
        for name, kind in relation_kinds.items()
    )
    return store.spark.sql(" UNION ALL ".join(count_queries))
