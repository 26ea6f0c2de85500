"""Readers for inputs collected into Parquet tables, using the schemas declared in ``schemas``."""

from pyspark.sql import DataFrame, SparkSession

from envtally.files.location import Location, glob_escape
from envtally.schemas import SNAPSHOT_SCHEMAS
from envtally.sources.text_files import BATCH_BYTES, file_stream_reader, to_glob_pattern


def table_path(folder: str, table_name: str) -> str:
    return f"{folder}/{table_name}.parquet"


def is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory at ``path`` using the schema for ``table_name``."""
    return spark.read.schema(SNAPSHOT_SCHEMAS[table_name]).parquet(glob_escape(path))


def stream_table(
    spark: SparkSession, path: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the table's files as a stream. This is the streaming equivalent of ``read_table``."""
    reader = file_stream_reader(spark, SNAPSHOT_SCHEMAS[table_name], batch_bytes)
    return reader.parquet(to_glob_pattern(Location(spark, path)))
