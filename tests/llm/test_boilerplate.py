"""Tests for boilerplate line removal based on per-site document frequency."""

from collections import Counter
from random import Random

from pyspark.sql.functions import lit, parse_url, size

from envtally.llm.boilerplate import strip_boilerplate
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, make_document_rows
from tests.support import row_multiset, make_df, rows


def test_line_frequency_is_computed_per_host(spark):
    pages = [
        (n, f"https://small.example/{n}", f" Menu\r\nstory {n}\n\nMenu")
        for n in range(3)
    ]
    pages += [
        (n, f"https://large.example/{n}", "Menu" if n < 6 else None)
        for n in range(3, 13)
    ]
    pages += [(n, f"https://tiny.example/{n}", "Menu\nMenu") for n in (13, 14)]
    pages_df = make_df(spark, "page bigint, url string, body string", pages).withColumn(
        "host", parse_url("url", lit("HOST"))
    )
    stripped_df = strip_boilerplate(
        pages_df, "host", id_column="page", text_column="body"
    )
    assert sorted(rows(stripped_df, "page", "body", "removed_lines")) == [
        *((n, f"story {n}\n", (0, 3)) for n in range(3)),
        *((n, body, ()) for n, _, body in pages[3:]),
    ]


def test_stripped_texts_match_brute_force(spark):
    rng = Random(0)
    lines = ["", " ", "home", "home ", "Home", *map(str, range(12))]
    records = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 9))), "en", site, 0)
        for doc_id, site in enumerate(
            rng.choices(["a", "b", "", None], [9, 3, 2, 2], k=150)
        )
    ]
    records += EDGE_CASE_ROWS + make_document_rows(["all\nof it"], "copies") * 3
    stripped_df = strip_boilerplate(
        make_documents_df(spark, records), "source", max_ratio=0.25
    )
    assert row_multiset(
        stripped_df, "doc_id", "text", size("removed_lines")
    ) == Counter(brute_force.remove_boilerplate_lines(records, 0.25, 3))
