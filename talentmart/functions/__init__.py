"""Column expressions for the warehouse's text, number and date rules."""

from talentmart.functions.columns import (
    first_known,
    flag_count,
    flag_share,
    null_if_zero,
    round_half_away,
    round_half_even_int,
    strip_prefix,
    unicode_trim,
)

__all__ = [
    "first_known", "flag_count", "flag_share",
    "null_if_zero", "round_half_away", "round_half_even_int", "strip_prefix",
     "unicode_trim",
]
