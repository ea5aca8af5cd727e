"""Built-in column expressions for the discharge data.

Everything here returns a ``Column`` so that it stays inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the publisher uses for stays of 120 days or more.
TOP_CODED_STAY = "120 +"
TOP_CODED_DAYS = 120

# Death marker in patient_disposition.
EXPIRED = "Expired"

_DIGITS = r"^[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    """Strip surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_valid_stay(c: str | Column = "length_of_stay") -> Column:
    """True when the trimmed stay is the top-coded text or all ASCII digits; never null."""
    t = trim_space(c)
    return F.coalesce((t == TOP_CODED_STAY) | t.rlike(_DIGITS), F.lit(False))


def top_coded_stay(c: str | Column = "length_of_stay") -> Column:
    """Stay in days with the top-coded text read as 120; other text gives null."""
    t = trim_space(c)
    return (
        F.when(t == TOP_CODED_STAY, F.lit(TOP_CODED_DAYS))
        .when(t.rlike(_DIGITS), t.try_cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )


def numeric_stay(c: str | Column = "length_of_stay") -> Column:
    """Stay read strictly as a decimal number; the top-coded text and other text give null."""
    t = trim_space(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double")).otherwise(F.lit(None).cast("double"))


def code_label(code: str | Column, description: str | Column, width: int) -> Column:
    """``<last width digits of the zero-padded code> - <description or 'nan'>``.

    The rightmost digits are kept, so code 12345 at width 4 gives ``2345``.
    A null code gives a null label; a null description gives the text ``nan``.
    """
    digits = _col(code).cast("string")
    padded = F.right(F.concat(F.lit("0" * width), digits), F.lit(width))
    return F.concat(padded, F.lit(" - "), F.coalesce(_col(description), F.lit("nan")))


def expired_flag(c: str | Column = "patient_disposition") -> Column:
    """True exactly when the disposition is ``Expired``; null counts as false."""
    return F.coalesce(_col(c) == EXPIRED, F.lit(False))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Division that gives null instead of failing on a zero denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
