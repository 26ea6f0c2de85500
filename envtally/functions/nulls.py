"""Null-check predicates."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col


def any_null(columns: Iterable[str]) -> Column:
    return reduce(or_, (col(column).isNull() for column in columns))
