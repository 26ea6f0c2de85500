"""Tests for the Bloom filter that drops non-matching rows before a shuffle."""

from envtally.llm.joins import apply_bloom_filter
from tests.support import rows


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = apply_bloom_filter(
        spark.range(1_000_000), spark.range(0, 1_000_000, 2), "id"
    )
    counts_by_match = dict(
        rows(filtered_df.groupBy(filtered_df["id"] % 2 == 0).count())
    )
    assert counts_by_match[True] == 500_000 and counts_by_match.get(False, 0) < 2_500
