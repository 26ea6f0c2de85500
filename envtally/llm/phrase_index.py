"""A positional inverted index with phrase and proximity search, using only Spark built-ins.

The index is a Parquet table of postings: a ``term``, its document key and its ``position``.
Subtracting a term's offset in the phrase from its position gives a candidate start, so phrase
matches are the intersection of the shifted posting lists. The search starts from each phrase's
rarest term, filters by the second rarest, and joins the long posting lists only against the few
remaining candidates.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    size,
    translate,
    when,
)

from envtally.files.location import Location, glob_escape, write_and_read_parquet
from envtally.files.scratch import ScratchDir, materialize
from envtally.llm.joins import (
    DOC_KEY,
    broadcast_if_small,
    build_document_key,
    named,
    apply_bloom_filter,
)
from envtally.operators.columns import join_aggregate

# ASCII letters and digits, plus all non-ASCII characters.
_WORD_PATTERN = r"[a-zA-Z0-9\x80-\x{10FFFF}]+"
_MATCH_KEY = ["phrase", "length", *DOC_KEY, "start"]
_POSTING_COLUMNS = ["position", *DOC_KEY, "term"]
# Inclusive ranges of term ranks (rarest first) to intersect in each pass, after rank 1.
_TERM_RANK_RANGES = ((2, 2), (3, 2**31 - 1))


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def term_of(word: Column) -> Column:
    """Normalize a word to an index term by lowercasing ASCII letters only."""
    is_ascii = octet_length(word) == F.length(word)
    ascii_lowered = translate(word, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(word)).otherwise(ascii_lowered)


@dataclass(frozen=True)
class PhraseIndex:
    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> PhraseIndex:
        """Build the index by writing a posting for every word of every text to a new directory.

        Each task indexes its own documents, so there is no shuffle and a term's posting list is
        never collected into one partition. A null text has no postings.
        """
        key_columns = named(build_document_key(docs, id_column, text_column))
        tokenized_docs = docs.select(
            *key_columns, extract_words(docs[text_column]).alias("words")
        )
        words = tokenized_docs.select(
            *DOC_KEY, posexplode_outer("words").alias("position", "word")
        )
        postings = words.filter(col("word").isNotNull()).select(
            term_of(col("word")).alias("term"), *DOC_KEY, "position"
        )
        return cls(write_and_read_parquet(postings, Location(docs.sparkSession, path)))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PhraseIndex:
        return cls(spark.read.parquet(glob_escape(path)))

    def lengths(self) -> DataFrame:
        """Return ``n_words`` for each document with at least one word."""
        return self.postings.groupBy(*DOC_KEY).agg(
            (F.max("position") + 1).alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of ``phrases``, which has a unique ``phrase`` and a ``terms`` array.

        Each match has ``phrase``, ``length``, the document key, ``start`` and ``distance``.
        Distance 0 is an exact match. In a proximity match, each term is within ``distance`` words
        (at most ``slop``) of its expected position relative to the phrase's rarest term.
        Ties in term frequency are broken by position in the phrase, earliest first.
        """
        with ScratchDir(phrases.sparkSession, "search") as scratch:
            terms = scratch.hold(self._by_rarity(phrases, scratch))
            rarest_terms = broadcast_if_small(terms.filter(col("rank") == 1))
            start = col("position") - col("offset")
            candidates = self.postings.join(rarest_terms, "term").withColumn(
                "start", start
            )
            matches = (
                candidates.select(*_MATCH_KEY).distinct().withColumn("distance", lit(0))
            )
            for min_rank, max_rank in _TERM_RANK_RANGES:
                matches = self._narrow(
                    scratch.hold(matches), terms, min_rank, max_rank, slop
                )
            return materialize(matches)

    def _lists(self, terms: DataFrame) -> DataFrame:
        distinct_terms = broadcast_if_small(terms.select("term").distinct())
        return self.postings.join(distinct_terms, "term", "left_semi")

    def _by_rarity(self, phrases: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Explode phrases into terms with their ``offset`` and frequency ``rank``, rarest first."""
        length = size("terms").alias("length")
        exploded_terms = posexplode("terms")
        terms = scratch.hold(
            phrases.select("phrase", length, exploded_terms.alias("offset", "term"))
        )
        term_counts = self._lists(terms).groupBy("term").count()
        rank_window = Window.partitionBy("phrase").orderBy(
            asc_nulls_first("count"), "offset"
        )
        terms_with_counts = join_aggregate(terms, term_counts, "term", "left")
        return terms_with_counts.withColumn("rank", row_number().over(rank_window))

    def _narrow(
        self,
        matches: DataFrame,
        terms: DataFrame,
        min_rank: int,
        max_rank: int,
        slop: int,
    ) -> DataFrame:
        """Keep the matches that also contain all terms ranked ``min_rank`` to ``max_rank``."""
        terms_in_range = terms.filter(col("rank").between(min_rank, max_rank)).select(
            "phrase", "offset", "term"
        )
        probes = (
            matches.join(broadcast_if_small(terms_in_range), "phrase")
            .withColumn("shift", explode(lit(list(range(-slop, slop + 1)))))
            .withColumn("position", col("start") + col("offset") + col("shift"))
        )
        verified_matches = (
            probes.join(
                apply_bloom_filter(
                    self._lists(terms_in_range), probes, *_POSTING_COLUMNS
                ),
                _POSTING_COLUMNS,
                "left_semi",
            )
            .groupBy(*_MATCH_KEY, "offset")
            .agg(F.min(greatest("distance", F.abs("shift"))).alias("distance"))
            .groupBy(*_MATCH_KEY)
            .agg(F.max("distance").alias("distance"), count("*").alias("found"))
            .filter(col("found") == least("length", lit(max_rank)) - min_rank + 1)
        )
        return verified_matches.drop("found").unionByName(
            matches.filter(col("length") < min_rank)
        )
