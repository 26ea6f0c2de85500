"""Line deduplication by per-site frequency, using only Spark's built-in functions.

Menus and footers appear on a large fraction of a site's pages, however small the site. A line that
is merely common across the web, such as a quotation, is rare within any one site and is retained.

The body of a heavily duplicated page also appears on many pages but is not boilerplate. Frequencies
therefore exclude near-duplicates, which retain their body so document deduplication can pick one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    inline,
    left,
    length,
    lit,
    posexplode,
    right,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from envtally.files.scratch import ScratchDir, materialize
from envtally.llm.joins import (
    DOC_KEY,
    join_results,
    broadcast_if_small,
    build_document_key,
    named,
)
from envtally.operators.columns import join_aggregate

_WHITESPACE = " \t\x0b\x0c\r"
# An edited line still shares a prefix or suffix of this length with the original.
_AFFIX_CHARS = 32
# Texts with a Jaccard similarity of 0.8 overlap by at least 80%; this leaves a margin.
_NEAR_DUPLICATE_RATIO = 0.75


def strip_boilerplate(
    docs: DataFrame,
    site_column: str,
    *,
    max_ratio: float = 0.3,
    min_pages: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of their site's pages.

    ``site_column`` holds the host or any other site identifier. Adds ``n_lines`` and
    ``removed_lines``, the zero-based indices of the removed lines. Lines are split on ``\\n``,
    trimmed and compared by 64-bit hash. Blank lines are retained, as are lines on fewer than
    ``min_pages`` pages, which protects very small sites.

    Each distinct text of a site counts as one page, and a line counts once per page.
    Near-duplicates are excluded from the counts. These are pages with over 75% of their characters
    in lines whose 32-character prefix or suffix appears on at least ``min_pages`` pages of the site.
    They lose only the boilerplate found on the other pages, so a site consisting entirely of
    near-duplicates is unchanged.

    A null or empty text counts towards its site's total; a null text stays null and has 0 lines.
    A page with a null site is unchanged. No row is dropped, even if all of its lines are removed.

    Only hashes are counted, with partial aggregation before the shuffle, so sites can be any size.
    """
    doc_key = build_document_key(docs, id_column, text_column, site_column)
    lines = split(docs[text_column], "\n")
    pages = docs.filter(docs[site_column].isNotNull()).select(
        *named(doc_key),
        docs[site_column].alias("site"),
        transform(lines, _fingerprint_line).alias("lines"),
    )
    with ScratchDir(docs.sparkSession, "boilerplate") as scratch:
        pages = scratch.hold(pages)
        unique_pages = scratch.hold(_deduplicate_pages(pages, min_pages, scratch))
        boilerplate = scratch.hold(
            _find_frequent_lines(unique_pages, max_ratio, min_pages)
        )
        removals = materialize(
            pages.select(
                *DOC_KEY, "site", posexplode("lines.whole").alias("number", "line")
            )
            .join(broadcast_if_small(boilerplate), ["site", "line"], "left_semi")
            .groupBy(*DOC_KEY)
            .agg(sort_array(collect_set("number")).alias("numbers"))
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        indices = result["numbers"]
        stripped = when(
            indices.isNotNull(), concat_ws("\n", _drop_lines(lines, indices))
        )
        return {
            text_column: coalesce(stripped, docs[text_column]),
            "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
            "removed_lines": coalesce(indices, array()),
        }

    return join_results(docs, doc_key, removals, build_output_columns)


def _fingerprint_line(line: Column) -> Column:
    """Return the line's hash (``whole``), affix hashes (``ends``) and ``size``; null if blank."""
    trimmed = btrim(line, lit(_WHITESPACE))
    affixes = array(*(xxhash64(fn(trimmed, lit(_AFFIX_CHARS))) for fn in (left, right)))
    fields = {"whole": xxhash64(trimmed), "ends": affixes, "size": length(trimmed)}
    return when(trimmed != "", struct(*named(fields)))


def _deduplicate_pages(
    pages: DataFrame, min_pages: int, scratch: ScratchDir
) -> DataFrame:
    """Return the ``site`` and hashed ``lines`` of each distinct text, excluding near-duplicates."""

    def count_chars(lines: Column) -> Column:
        return aggregate(lines["size"], lit(0), lambda acc, size: acc + size)

    distinct_pages = scratch.hold(
        pages.withColumn("lines", array_distinct(array_compact("lines")))
        .drop("doc")
        .dropDuplicates(["site", "text_hash"])
    )
    common_affixes = scratch.hold(
        _count_pages_per_line(distinct_pages, flatten("lines.ends"), min_pages)
    )
    near_duplicates = (
        distinct_pages.select(
            "site",
            "text_hash",
            count_chars(col("lines")).alias("total"),
            inline("lines"),
        )
        .withColumn("line", explode("ends"))
        .join(
            broadcast_if_small(common_affixes.drop("pages")),
            ["site", "line"],
            "left_semi",
        )
        .groupBy("site", "text_hash", "total")
        .agg(collect_set(struct("whole", "size")).alias("shared"))
        .filter(count_chars(col("shared")) > _NEAR_DUPLICATE_RATIO * col("total"))
    )
    unique_pages = distinct_pages.join(
        near_duplicates.hint("merge"), ["site", "text_hash"], "left_anti"
    )
    return unique_pages.select("site", col("lines.whole").alias("lines"))


def _count_pages_per_line(
    pages: DataFrame, hashes: Column, min_pages: int
) -> DataFrame:
    return (
        pages.select("site", explode(array_distinct(hashes)).alias("line"))
        .groupBy("site", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )


def _find_frequent_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    site_totals = pages.groupBy("site").agg(count("*").alias("total"))
    line_counts = _count_pages_per_line(pages, col("lines"), min_pages)
    is_frequent = col("pages") / col("total") > max_ratio
    return (
        join_aggregate(line_counts, site_totals, "site", "inner")
        .filter(is_frequent)
        .select("site", "line")
    )


def _drop_lines(lines: Column, indices: Column) -> Column:
    """Remove the lines at the given indices, in linear time."""

    def select_remaining(line_array: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), F.size(line_array) - 1), indices
        )
        return transform(remaining_indices, lambda i: line_array[i])

    # Bind the array to a lambda variable so the text is not split again for every line.
    return transform(array(lines), select_remaining)[0]
