"""Register stored tables in the catalog so that they can be queried by name in SQL."""

import re

from pyspark.sql import SparkSession

from envtally.files.table import NULL_PARTITION, Table
from envtally.functions.text import sql_string


def create_database(spark: SparkSession, database: str, path: str) -> None:
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"not a plain database name: {database!r}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {sql_string(path)}")


class CatalogEntry:
    """The external table that exposes ``table`` in a catalog database."""

    def __init__(self, table: Table, database: str) -> None:
        self._table, self._spark = table, table.spark
        self._name = f"`{database}`.{table.folder.root.name}"

    def register(self) -> None:
        """Create or update the external table. Raise if its name is used by another store."""
        location = self._location()
        if location is not None and not self._is_own(location):
            raise ValueError(
                f"{self._name} belongs to another store; choose another database name"
            )
        self._point_at_current_files(location)

    def refresh(self) -> None:
        """Sync the external table with the current data, if registered in the session's catalog."""
        location = self._location()
        if location is not None and self._is_own(location):
            self._point_at_current_files(location)

    def _location(self) -> str | None:
        if not self._spark.catalog.tableExists(self._name):
            return None
        details = self._spark.sql(f"DESCRIBE TABLE EXTENDED {self._name}").collect()
        return next(
            (row.data_type for row in details if row.col_name == "Location"), ""
        )

    def _is_own(self, location: str) -> bool:
        return location.startswith(f"{self._table.folder.root.uri}/")

    def _point_at_current_files(self, location: str | None) -> None:
        """Point the external table at the current version. Dropping a stale one keeps its files."""
        table = self._table
        current_uri = self._table.folder.require_current().uri
        if location != current_uri:
            partition_cols = ", ".join(table.partition_by)
            partition_clause = (
                f"PARTITIONED BY ({partition_cols})" if partition_cols else ""
            )
            self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")
            self._spark.sql(
                f"CREATE TABLE {self._name} ({table.schema}) USING parquet {partition_clause} "
                f"LOCATION {sql_string(current_uri)}"
            )
        if table.partition_by:
            self._add_missing_partitions()
        self._spark.catalog.refreshTable(self._name)

    def _add_missing_partitions(self) -> None:
        existing = {
            row[0] for row in self._spark.sql(f"SHOW PARTITIONS {self._name}").collect()
        }
        missing = [
            f"PARTITION ({_partition_spec(name)}) LOCATION {sql_string(path)}"
            for name, path in self._table.partitions().items()
            if name not in existing
        ]
        if missing:
            self._spark.sql(
                f"ALTER TABLE {self._name} ADD IF NOT EXISTS {' '.join(missing)}"
            )


def _partition_spec(partition_name: str) -> str:
    pairs = (segment.split("=") for segment in partition_name.split("/"))
    return ", ".join(
        f"{k} = {'null' if v == NULL_PARTITION else sql_string(v)}" for k, v in pairs
    )
