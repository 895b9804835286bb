"""Number, text and flag expressions, all built from Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, digits: int = 0) -> Column:
    """Round a double half away from zero on its binary value.

    ``round`` in Spark rounds the decimal text of a double, so 1.005 becomes 1.01
    although the double is just below 1.005. Scaling, adding one half and flooring
    the magnitude rounds the double itself, as analytical engines usually do.
    """
    x = _col(c)
    scale = float(10 ** digits)
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5) / scale


def round_half_even_int(c: Column | str) -> Column:
    """Nearest integer with halves to even, as an INT (a rounding cast)."""
    return F.bround(_col(c), 0).cast("int")


# Unicode space separators (category Zs): the characters a SQL TRIM strips besides
# the plain space. Tabs and zero-width spaces are not in this category.
_ZS_EDGES = r"^\p{Zs}+|\p{Zs}+$"


def unicode_trim(c: Column | str) -> Column:
    """Remove leading and trailing Unicode space separators, keeping tabs."""
    return F.regexp_replace(_col(c), _ZS_EDGES, "")


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Drop ``prefix`` (case-sensitive) from the start of a text, else keep it whole."""
    x = _col(c)
    return F.when(x.startswith(prefix), F.substring(x, F.lit(len(prefix) + 1), F.length(x))).otherwise(x)


def null_if_zero(c: Column | str) -> Column:
    """Treat 0 as an unknown-value sentinel."""
    return F.nullif(_col(c), F.lit(0.0))


def first_known(*cols: Column | str) -> Column:
    """The first non-NULL argument."""
    return F.coalesce(*[_col(c) for c in cols])


def flag_count(c: Column | str) -> Column:
    """Rows whose flag is true; NULL counts as false."""
    return F.count_if(F.coalesce(_col(c), F.lit(False)))


def flag_share(c: Column | str) -> Column:
    """Fraction of rows whose flag is true, as a double; NULL flags stay in the denominator."""
    return F.avg(F.when(_col(c), F.lit(1.0)).otherwise(F.lit(0.0)))
