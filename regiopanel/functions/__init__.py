"""Column expressions shared by the operators."""

from regiopanel.functions.numeric import clamp, round_half_away
from regiopanel.functions.parse import DECIMAL_TEXT, is_decimal_text, parse_decimal, to_double
from regiopanel.functions.stats import pearson, pearson_parts, varies

__all__ = [
    "DECIMAL_TEXT",
    "clamp",
    "is_decimal_text",
    "parse_decimal",
    "pearson",
    "pearson_parts",
    "round_half_away",
    "to_double",
    "varies",
]
