"""Parsing and normalization of module and package names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    translate,
)

from envtally.functions.text import strip, strip_token


def get_top_level_package(module: Column) -> Column:
    return substring_index(module, ".", 1)


def package_name(raw_module: Column) -> Column:
    """Return the top-level package of a logged module name."""
    return get_top_level_package(strip_token(raw_module))


def is_public(name: Column) -> Column:
    return (name != "") & ~name.startswith("_")


def to_import_name(name: Column) -> Column:
    """Convert a distribution name to its usual import name, replacing hyphens with underscores."""
    return replace(name, lit("-"), lit("_"))


def normalize_package_name(name: Column) -> Column:
    """Lowercase ASCII letters and replace hyphens with underscores."""
    return translate(name, ascii_uppercase + "-", ascii_lowercase + "_")


def parse_spec_name(line: Column) -> Column:
    """Extract the name from a package spec of the form ``[- ][channel::]name[version][# comment]``.

    Return null for section headers such as ``dependencies:``, comments and other nameless lines.
    """
    spec = strip(regexp_replace(strip(substring_index(line, "#", 1)), r"\A-", ""))
    name = regexp_extract(spec, r"(?s)\A(?!.*:\z)(?:.*?::)?+([^ <>=!~]*)", 1)
    return nullif(strip(name), lit(""))
