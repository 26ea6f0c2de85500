"""Import analytics on raw events, before allowlist filtering."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    substring_index,
    transform,
    when,
)

from envtally.functions.names import (
    normalize_package_name,
    get_top_level_package,
    to_import_name,
)
from envtally.functions.text import strip_token
from envtally.operators.columns import join_aggregate
from envtally.operators.events import filter_valid_timestamps
from envtally.operators.name_set import NameSet
from envtally.operators.packages import (
    PackageRules,
    explode_imports,
    extract_import_names,
    explode_mentions,
)


def count_imports(events: DataFrame, stdlib: NameSet) -> DataFrame:
    """Count mentions and events per third-party package."""
    counts_df = (
        explode_imports(events)
        .filter(~col("is_event"))
        .groupBy("package_name")
        .agg(count("*").alias("mentions"), count_if("is_first").alias("events"))
    )
    return stdlib.discard(counts_df, "package_name")


def count_mentions_by_status(
    events: DataFrame, rules: PackageRules, status: str
) -> DataFrame:
    """Count mentions, users and environments per package with a given status (kept, untracked)."""
    return (
        rules.having_verdict(explode_mentions(filter_valid_timestamps(events)), status)
        .groupBy("package_name", "env_name", "user_id")
        .agg(count("*").alias("mentions"))
        .groupBy("package_name")
        .agg(
            F.sum("mentions").alias("mentions"),
            count_distinct("user_id").alias("users"),
            count_distinct("env_name").alias("environments"),
        )
    )


def find_allowlist_near_misses(
    events: DataFrame, allowlist_lines: DataFrame, stdlib: NameSet
) -> DataFrame:
    """Find untracked imports that differ from an allowlist entry only in case or hyphenation."""
    allowlist_df = extract_import_names(allowlist_lines, stdlib)
    name = col("package_name")
    rules = PackageRules(stdlib, NameSet.from_column(allowlist_df, "package_name"))
    normalized_df = allowlist_df.groupBy(
        normalize_package_name(name).alias("folded")
    ).agg(F.min(name).alias("listed_as"))
    return (
        rules.having_verdict(explode_mentions(events), "untracked")
        .groupBy(name)
        .agg(count("*").alias("mentions"), count_distinct("user_id").alias("users"))
        .join(normalized_df, normalize_package_name(name) == col("folded"))
        .select(name, col("listed_as").alias("allowlist_name"), "mentions", "users")
    )


def compare_declared_to_imported(
    spec_lines: DataFrame, events: DataFrame, stdlib: NameSet
) -> DataFrame:
    """Classify packages as used, unused or undeclared in environments that have a package list."""
    import_name = to_import_name(col("package_name")).alias("package_name")
    declared_df = extract_import_names(spec_lines, stdlib, "env_name").select(
        "env_name", import_name, lit(True).alias("is_declared")
    )
    imported_df = (
        stdlib.discard(explode_mentions(events), "package_name")
        .select("env_name", import_name, "user_id")
        .distinct()
        .select("env_name", "package_name", lit(False).alias("is_declared"))
    )
    user_count = count_if(~col("is_declared"))
    status = (
        when(user_count == 0, "unused")
        .when(F.max("is_declared"), "used")
        .otherwise("undeclared")
    )
    comparison_df = (
        declared_df.unionByName(imported_df)
        .groupBy("env_name", "package_name")
        .agg(status.alias("status"), user_count.alias("users"))
    )
    return join_aggregate(
        comparison_df, spec_lines.select("env_name").distinct(), "env_name", "inner"
    )


def compute_submodule_usage(events: DataFrame, packages: Sequence[str]) -> DataFrame:
    """Count events and users per second-level module of ``packages`` (empty for the top level)."""

    def truncate_to_submodule(mention: Column) -> Column:
        return substring_index(concat(strip_token(mention), lit(".")), ".", 2)

    def contains_package_name(mention: Column) -> Column:
        return reduce(or_, (mention.contains(name) for name in packages), lit(False))

    module = col("module")
    modules = array_distinct(
        transform(F.filter("packages", contains_package_name), truncate_to_submodule)
    )
    return (
        events.select("user_id", explode(modules).alias("module"))
        .filter(get_top_level_package(module).isin(list(packages)))
        .groupBy(
            get_top_level_package(module).alias("package_name"),
            substring_index(module, ".", -1).alias("submodule"),
        )
        .agg(count("*").alias("events"), count_distinct("user_id").alias("users"))
    )
