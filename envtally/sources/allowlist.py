"""Load the package allowlist and the standard library's module names."""

import sys

from pyspark.sql import DataFrame, SparkSession

from envtally.files.location import Location
from envtally.operators.name_set import NameSet
from envtally.operators.packages import PackageRules, extract_import_names
from envtally.sources.tables import is_table, read_table
from envtally.sources.text_files import scan_text

# Public modules removed from and added to the standard library since Python 3.11.
_REMOVED_SINCE_3_11 = """
    aifc asynchat asyncore audioop cgi cgitb chunk crypt distutils imghdr imp lib2to3 mailcap
    msilib nis nntplib ossaudiodev pipes smtpd sndhdr spwd sre_compile sre_constants sre_parse
    sunau telnetlib uu xdrlib
""".split()
_ADDED_SINCE_3_11 = ["annotationlib", "compression", "profiling"]


def default_stdlib() -> NameSet:
    """Return the public modules of Python 3.11, so results do not vary with the interpreter."""
    names = {*sys.stdlib_module_names, *_REMOVED_SINCE_3_11} - {*_ADDED_SINCE_3_11}
    return NameSet.of(name for name in names if not name.startswith("_"))


def read_allowlist(spark: SparkSession, path: str, stdlib: NameSet) -> DataFrame:
    """Read the allowed import names from a text file or a table of its lines."""
    file = Location(spark, path)
    if not file.exists():
        raise FileNotFoundError(f"no allowlist at {file.display_path}")
    if is_table(path):
        return extract_import_names(read_table(spark, path, "allowlist_lines"), stdlib)
    return extract_import_names(scan_text(file).toDF("line_text"), stdlib)


def read_rules(
    spark: SparkSession,
    allowlist_file: str | None = None,
    stdlib: NameSet | None = None,
) -> PackageRules:
    """Build package rules from an allowlist. With no file or an empty one, track every name."""
    stdlib = default_stdlib() if stdlib is None else stdlib
    if not allowlist_file:
        return PackageRules(stdlib)
    allowlist = read_allowlist(spark, allowlist_file, stdlib)
    return PackageRules(stdlib, NameSet.from_column(allowlist, "package_name"))
