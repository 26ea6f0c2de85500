"""Whitespace handling and string escaping."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    encode,
    lit,
    regexp_replace,
    replace,
    substring,
    translate,
    url_decode,
    when,
)

# All Unicode whitespace characters; the highest code point is U+3000, the ideographic space.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

# Characters that have a two-character escape sequence in JSON.
_SHORT_ESCAPES = {
    '"': '\\"',
    "\\": "\\\\",
    "\b": "\\b",
    "\f": "\\f",
    "\n": "\\n",
    "\r": "\\r",
    "\t": "\\t",
}


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def strip_token(text: Column) -> Column:
    """Like ``strip``, but optimized for short strings that are rarely padded.

    Checking for a visible ASCII character at both ends is several times cheaper than trimming.
    """
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(strip(text))


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only whitespace."""
    return text.isNull() | (~text.between("!", "~") & (strip(text) == ""))


def sql_string(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    escaped = re.sub(
        r"[^0-9A-Za-z_./:-]", lambda match: f"\\U{ord(match[0]):08x}", text
    )
    return f"'{escaped}'"


def ascii_json_escape(text: Column) -> Column:
    """Escape ``text`` as an unquoted, ASCII-only JSON string with lowercase hex digits.

    Strings that need no escaping are unchanged. Others are encoded as one ``\\uxxxx`` per UTF-16
    code unit, and printable ASCII characters are then restored by percent-decoding.
    """
    # Avoid ``lower``, which takes seconds on each executor to build the Unicode case tables.
    hex_digits = translate(F.hex(encode(text, "UTF-16BE")), "ABCDEF", "abcdef")
    code_units = regexp_replace(hex_digits, "....", r"\\u$0")
    for char, escape in _SHORT_ESCAPES.items():
        code_units = replace(code_units, lit(f"\\u{ord(char):04x}"), lit(escape))
    escaped = url_decode(regexp_replace(code_units, r"\\u00(?!7f)([2-7].)", "%$1"))
    return when(text.rlike(r'[^ -~]|["\\]'), escaped).otherwise(text)
