"""Text normalisation and parsing of display strings.

NFKC normalisation is the only step without a built-in Spark expression; it is
an Arrow-batched pandas UDF. Everything else is regular expressions and
built-in string functions that stay inside whole-stage code generation.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Java regex flag: \s matches every Unicode white-space character.
_U = "(?U)"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _make_nfkc_udf():
    # Built inside a function so that the UDF is shipped to Python workers by
    # value and they need not import this package.
    def normalize_all(values: pd.Series) -> pd.Series:
        import unicodedata

        return values.map(lambda v: unicodedata.normalize("NFKC", v), na_action="ignore")

    return pandas_udf(normalize_all, StringType())


_nfkc_udf = None


def nfkc(c) -> Column:
    """Unicode NFKC form (full-width letters, digits and ``＃`` become ASCII)."""
    global _nfkc_udf
    if _nfkc_udf is None:
        _nfkc_udf = _make_nfkc_udf()
    return _nfkc_udf(_col(c))


def strip_space(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), F.lit(_U + r"^\s+|\s+$"), F.lit(""))


def squash_space(c) -> Column:
    """Replace each run of white space by one space and trim the ends."""
    return F.trim(F.regexp_replace(_col(c), F.lit(_U + r"\s+"), F.lit(" ")))


def hashtags(caption) -> Column:
    """Distinct lower-case hashtags of an NFKC-normalised caption, in order of first use.

    A hashtag is each maximal run of characters directly after ``#`` that holds
    no white space, ``#`` or ``@``.
    """
    runs = F.regexp_extract_all(_col(caption), F.lit(_U + r"#([^\s#@]+)"), 1)
    return F.array_distinct(F.transform(runs, lambda t: F.lower(t)))



_PLAIN_COUNT = r"^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)$"
_UNIT_COUNT = r"^([0-9]+(\.[0-9]+)?)([万wW亿])$"


def parse_count(text, normalised: bool = False) -> Column:
    """Parse a display count such as ``8,321``, ``1.2万``, ``1.2w`` or ``3.4亿``.

    The text is NFKC-normalised (unless ``normalised``) and trimmed. Plain or
    comma-grouped digits give that integer; a decimal number followed by a unit
    is multiplied exactly and rounded half up. Anything else gives null.
    """
    s = _col(text) if normalised else nfkc(text)
    s = strip_space(s)
    number = F.regexp_extract(s, _UNIT_COUNT, 1).try_cast("decimal(32,12)")
    unit = F.regexp_extract(s, _UNIT_COUNT, 3)
    multiplier = F.when(unit == "亿", F.lit(100_000_000)).otherwise(F.lit(10_000))
    scaled = F.round(number * multiplier, 0)
    return (
        F.when(s.rlike(_PLAIN_COUNT), F.regexp_replace(s, ",", "").try_cast("bigint"))
        .when(s.rlike(_UNIT_COUNT), scaled.try_cast("bigint"))
    )


# Full-width forms U+FF01..U+FF5E are ASCII U+0021..U+007E shifted by 0xFEE0,
# and U+3000 is the ideographic space; NFKC maps each of them to its ASCII twin.
_FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "\u3000"
_HALF_WIDTH = "".join(chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)) + " "


def nfkc_sql(expr: str) -> str:
    """A DuckDB expression mapping full-width characters of ``expr`` to ASCII.

    This is the part of NFKC that the raw text uses (full-width letters,
    digits, punctuation and spaces), for reference SQL run outside Spark.
    """
    def quote(s):
        return "'" + s.replace("'", "''") + "'"

    return f"translate({expr}, {quote(_FULL_WIDTH)}, {quote(_HALF_WIDTH)})"


def ip_region(ip_label) -> Column:
    """Region name of an IP location label: ``IP属地：广东`` becomes ``广东``.

    NFKC, trim, drop a leading ``IP属地`` and one following ``:``, trim again;
    null when nothing is left.
    """
    s = strip_space(nfkc(ip_label))
    s = strip_space(F.regexp_replace(s, F.lit("^IP属地:?"), F.lit("")))
    return F.when(s != "", s)
