"""Text cleaning for the CSV feeds.

The CSV feeds mark missing cells with a family of tokens; a cell equal to one
of them (before any trimming) is missing.  Trimming then removes every
character Python's ``str.strip`` treats as white space, so padding with tabs,
no-break or ideographic spaces disappears as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers of the CSV feeds (the default token list of the common
# pandas CSV reader), in their usual order.
NULL_MARKERS: tuple[str, ...] = (
    "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# The 29 characters Python's str.strip() removes: ASCII controls tab..CR and
# FS..US, space, NEL, no-break space, ogham space, U+2000..U+200A, line and
# paragraph separators, narrow no-break, medium math and ideographic spaces.
WHITESPACE: str = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (all of WHITESPACE)."""
    return F.btrim(col, F.lit(WHITESPACE))


def is_marker(col: Column, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """True when a non-null cell is empty or exactly a missing-value marker."""
    return (col == F.lit("")) | col.isin(list(markers))


def clean_text(col: Column, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Null for null, empty or marker cells (tested before trimming); else the trimmed text."""
    return F.when(col.isNull() | is_marker(col, markers), F.lit(None).cast("string")).otherwise(
        strip_ws(col)
    )


def is_padded(col: Column) -> Column:
    """True when a cell differs from itself with outer white space removed."""
    return col != strip_ws(col)
