"""Column expressions for dirty text values.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signed decimal integer, digits only: the accepted spelling of a numeric node id.
_LONG_ID = r"^-?[0-9]+\z"
# Calendar date written exactly as yyyy-MM-dd.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Trim leading and trailing spaces; an empty value or the text 'null' becomes NULL."""
    t = F.btrim(_col(c), F.lit(" "))
    return F.when(t.isin("", "null"), F.lit(None).cast("string")).otherwise(t)


def long_id(c) -> Column:
    """The 64-bit value of a decimal id ('007' is 7), or NULL if the text is not one.

    Only an optional minus sign followed by ASCII digits is accepted: no
    spaces, no plus sign, and the value must fit a signed 64-bit integer.
    """
    s = _col(c)
    return F.when(s.rlike(_LONG_ID), s.try_cast("bigint"))


def is_long_id(c) -> Column:
    """True when ``long_id`` can read the text; false for NULL."""
    return F.coalesce(long_id(c).isNotNull(), F.lit(False))


def is_iso_date(c) -> Column:
    """True when the text is exactly yyyy-MM-dd and names a real calendar date."""
    s = _col(c)
    parsed = F.try_to_date(s, "yyyy-MM-dd")
    return F.coalesce(s.rlike(_ISO_DATE) & parsed.isNotNull(), F.lit(False))
