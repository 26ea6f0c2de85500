"""Read a snapshot: a directory with one ``NAME.parquet`` table per input and stored table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from envtally.operators.name_set import NameSet
from envtally.operators.packages import PackageRules
from envtally.period import Period
from envtally.sources.allowlist import read_rules
from envtally.sources.dumps import read_dump_lines
from envtally.sources.logs import LogTree, open_logs
from envtally.sources.tables import read_table, stream_table, table_path


@dataclass(frozen=True)
class Snapshot:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.path(name), name)

    def sessions(self, period: Period | None = None) -> DataFrame:
        sessions = self.table("env_sessions")
        return sessions.filter(period.contains("event_time")) if period else sessions

    def packages(self, period: Period | None = None) -> DataFrame:
        return self.table("env_packages")

    def events(self) -> DataFrame:
        return self.table("flat_events")

    def logs(self) -> LogTree:
        return open_logs(self.spark, self.folder)

    def dump_lines(self) -> DataFrame:
        return read_dump_lines(self.spark, self.path("dump_lines"))

    def stdlib(self) -> NameSet:
        return NameSet.from_column(self.table("stdlib_modules"), "module_name")

    def rules(self) -> PackageRules:
        return read_rules(self.spark, self.path("allowlist_lines"), self.stdlib())
