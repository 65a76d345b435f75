"""Text normalising expressions for keys, flags and categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerorank.functions import as_col

# Leading and trailing white space, tabs and line breaks included
# (``trim`` only removes spaces).
_EDGE_SPACE = r"^\s+|\s+$"

# Flag spellings found in booking extracts, compared after trimming and lower-casing.
TRUE_WORDS = ["y", "yes", "1", "true"]
FALSE_WORDS = ["n", "no", "0", "false"]

# Bag types in their canonical spelling.
BAG_TYPES = ["Origin", "Transfer", "Hot Transfer"]


def strip_space(c) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(as_col(c).cast("string"), _EDGE_SPACE, "")


def clean_text(c) -> Column:
    """Stripped text, NULL when nothing is left."""
    s = strip_space(c)
    return F.when(s != F.lit(""), s)


def clean_code(c) -> Column:
    """Stripped, upper-cased code, NULL when empty (airport and station codes)."""
    return F.upper(clean_text(c))


def flag_from_text(c) -> Column:
    """Read a text flag as 1/0; unknown spellings, empty text and NULL give NULL."""
    t = F.lower(strip_space(c))
    return (
        F.when(t.isin(*TRUE_WORDS), F.lit(1))
        .when(t.isin(*FALSE_WORDS), F.lit(0))
        .cast("int")
    )


def flag_true(c) -> Column:
    """1 for a true spelling, 0 for anything else including NULL."""
    return F.when(F.lower(strip_space(c)).isin(*TRUE_WORDS), F.lit(1)).otherwise(F.lit(0))


def canonical_bag_type(c) -> Column:
    """Match a bag type ignoring case and inner runs of white space."""
    t = F.lower(F.regexp_replace(strip_space(c), r"\s+", " "))
    out = F.lit(None).cast("string")
    for name in reversed(BAG_TYPES):
        out = F.when(t == F.lit(name.lower()), F.lit(name)).otherwise(out)
    return out
