"""Membership tests against a set of names of any size."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from envtally.functions.text import sql_string
from envtally.operators.columns import join_aggregate

INLINE_LIMIT = 2_000


@dataclass(frozen=True)
class NameSet:
    """A set of strings for flagging or filtering rows by membership.

    A small set is inlined in the query plan as an ``IN`` list, which avoids a shuffle regardless of
    skew and is pushed down to the scan. A larger set stays distributed and is joined.
    """

    members: frozenset[str] | DataFrame = frozenset()

    @classmethod
    def of(cls, names: Iterable[str]) -> NameSet:
        return cls(frozenset(names))

    @classmethod
    def from_column(
        cls, df: DataFrame, column: str, inline_limit: int = INLINE_LIMIT
    ) -> NameSet:
        names_df = df.select(col(column).alias("member")).dropna()
        head_rows = names_df.take(inline_limit + 1)
        if len(head_rows) > inline_limit:
            return cls(names_df.distinct())
        return cls.of(row.member for row in head_rows)

    def __bool__(self) -> bool:
        return isinstance(self.members, DataFrame) or bool(self.members)

    def count(self) -> int:
        return (
            self.members.count()
            if isinstance(self.members, DataFrame)
            else len(self.members)
        )

    def flag(self, df: DataFrame, column: str, flag_col: str) -> DataFrame:
        """Add ``flag_col``, indicating whether ``column`` is in the set. Nulls yield false."""
        if isinstance(self.members, DataFrame):
            lookup_df = self.members.select(
                col("member").alias(column), lit(True).alias(flag_col)
            )
            joined_df = join_aggregate(df, lookup_df, column, "left")
            return joined_df.select(
                *df.columns, col(flag_col).isNotNull().alias(flag_col)
            )
        if not self.members:
            return df.withColumn(flag_col, lit(False))
        in_list = ", ".join(map(sql_string, sorted(self.members)))
        return df.withColumn(
            flag_col, expr(f"{column} IS NOT NULL AND {column} IN ({in_list})")
        )

    def keep(self, df: DataFrame, column: str) -> DataFrame:
        return self.flag(df, column, "is_member").filter("is_member").drop("is_member")

    def discard(self, df: DataFrame, column: str) -> DataFrame:
        return (
            self.flag(df, column, "is_member").filter("NOT is_member").drop("is_member")
        )
