"""Extract package names from imports and determine which packages are tracked."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    posexplode_outer,
    sort_array,
    transform,
    when,
)

from envtally.functions.names import (
    is_public,
    package_name,
    parse_spec_name,
    get_top_level_package,
    to_import_name,
)
from envtally.operators.columns import with_column_computed_once
from envtally.operators.name_set import NameSet


@dataclass(frozen=True)
class PackageRules:
    """Standard library modules and the package allowlist. An empty allowlist allows every name."""

    stdlib: NameSet
    allowlist: NameSet = NameSet()

    def with_verdict(self, df: DataFrame) -> DataFrame:
        """Add ``verdict``, classifying ``package_name`` as private, stdlib, untracked or kept."""
        flagged_df = self.stdlib.flag(df, "package_name", "is_stdlib")
        flagged_df = self.allowlist.flag(flagged_df, "package_name", "is_listed")
        verdict = (
            when(col("package_name").startswith("_"), "private")
            .when(col("is_stdlib"), "stdlib")
            .when(lit(bool(self.allowlist)) & ~col("is_listed"), "untracked")
            .otherwise("kept")
        )
        return flagged_df.select(*df.columns, verdict.alias("verdict"))

    def having_verdict(self, df: DataFrame, verdict: str) -> DataFrame:
        return self.with_verdict(df).filter(col("verdict") == verdict).drop("verdict")

    def admitted(self, df: DataFrame) -> DataFrame:
        """Keep the rows whose ``package_name`` is allowlisted, or all rows if the list is empty."""
        return self.allowlist.keep(df, "package_name") if self.allowlist else df


def drop_internal_packages(df: DataFrame, stdlib: NameSet) -> DataFrame:
    """Drop the rows whose ``package_name`` is private or in the standard library."""
    return stdlib.discard(
        df.filter(~col("package_name").startswith("_")), "package_name"
    )


def explode_imports(events_df: DataFrame) -> DataFrame:
    """Emit one row per event (``is_event``) plus one per mention of a public top-level name.

    ``is_first`` flags the first occurrence of each name in each event. Sorting the array makes
    duplicates adjacent, so events can be counted per name without an event ID or a shuffle.
    """
    names = transform(coalesce("packages", array()), package_name)
    names_with_sentinel = sort_array(concat(names, array(lit(None).cast("string"))))
    pos, name = col("place"), col("package_name")
    return (
        events_df.withColumn("names", names_with_sentinel)
        .select("*", posexplode_outer("names").alias("place", "package_name"))
        .filter((pos == 0) | is_public(name))
        .withColumns(
            {"is_event": pos == 0, "is_first": ~name.eqNullSafe(get("names", pos - 1))}
        )
        .drop("packages", "names", "place")
    )


def explode_mentions(events_df: DataFrame) -> DataFrame:
    """Emit one row per mention of a public top-level name, keeping duplicates within an event."""
    exploded_df = events_df.withColumn("package_name", explode("packages")).drop(
        "packages"
    )
    normalized_df = with_column_computed_once(
        exploded_df, "package_name", package_name(col("package_name"))
    )
    return normalized_df.filter(is_public(col("package_name")))


def with_spec_names(spec_lines_df: DataFrame) -> DataFrame:
    """Parse ``spec_name`` from package list lines, dropping lines that do not name a package."""
    parsed_df = with_column_computed_once(
        spec_lines_df, "spec_name", parse_spec_name(col("line_text"))
    )
    return parsed_df.filter(col("spec_name").isNotNull()).drop("line_text")


def extract_import_names(
    spec_lines_df: DataFrame, stdlib: NameSet, *key_cols: str
) -> DataFrame:
    """Return the distinct ``package_name`` values allowed by package lists, per ``key_cols``.

    A hyphenated name yields two variants: as listed and with underscores.
    """
    top_level_name = get_top_level_package(col("spec_name"))
    variants_df = with_spec_names(spec_lines_df).select(
        *key_cols,
        explode(array(top_level_name, to_import_name(top_level_name))).alias(
            "package_name"
        )
    )
    public_df = variants_df.filter(is_public(col("package_name")))
    return stdlib.discard(public_df, "package_name").distinct()
