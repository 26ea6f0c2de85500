"""Small test corpora. All texts are synthetic, including the malformed ones."""

from random import Random

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = """
    the an er in on re st at en or ly ing tion ble ou es ed wh ha nd pro con ment ver ist al ward
    light ship ful ness day man land way work ter out up over some time side line house wood field
    hand book life port form press view point mark play ground head stone water fire star king
""".split()


def words(seed, count, syllables=SYLLABLES):
    rng = Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def prose(seed, count=80, syllables=SYLLABLES):
    return " ".join(words(seed, count, syllables))


def replace_random_words(text, seed, n_edits):
    """Return the text with `n_edits` randomly chosen words replaced by new ones."""
    tokens = text.split(" ")
    for position in Random(seed).sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{seed}x{position}"
    return " ".join(tokens)


# Nulls in each column, blank and one-word texts, unusual characters, duplicates, and two very
# long texts.
EDGE_CASE_ROWS = [
    (9000, None, "en", "odd", None),
    (9001, "", None, "odd", 0),
    (9002, " \t\r\n\x0b\x0c\n", "en", None, 7),
    (9003, "Word", "en", "odd", 4),
    (9004, "1 2 3 #*$%&|<> 4", "en", "odd", 16),
    (
        9005,
        "ÉCOLE école İstanbul ΣΑΣ a b c d e\x00f g\x1fh 𠮷野家 🙂\r\nÉCOLE",
        "fr",
        "odd",
        9,
    ),
    (None, prose("no id"), "en", "odd", 1),
    (9006, prose("twice"), "en", "odd", 1),
    (9006, prose("twice"), "en", "odd", 1),
    (9007, prose("one text"), "en", "odd", 1),
    (9007, prose("another text"), "en", None, 1),
    (-5, prose("long", 30_000), "en", "odd", 1),
    (9008, "x" * 30_000, "en", "odd", 1),
]


def make_document_rows(texts, source="web"):
    return [
        (doc_id, text, "en", source, len(text)) for doc_id, text in enumerate(texts)
    ]


def make_documents_df(spark, records):
    """Create a multi-partition DataFrame so that results cannot rely on co-located rows."""
    return make_df(spark, DOCUMENTS_SCHEMA, records).coalesce(3)
