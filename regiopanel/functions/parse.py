"""Reading numbers from text.

Source extracts carry their measures as text: ``"27.4"``, ``" 27.4 "``, but also
codes such as ``"NSD"``, ``"~"``, ``"**"``, ``"n/a"``, decimal commas (``"12,5"``)
and thousands separators (``"12,345"``). A value is read only when, without
outer white space, it is a plain decimal number: an optional sign, digits with
an optional fraction, and an optional exponent. Everything else, NaN and the
infinities included, becomes NULL, so a bad cell never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

# Optional sign, digits with optional fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number after trimming; NULL for NULL."""
    return _col(c).rlike(DECIMAL_TEXT)


def parse_decimal(c: Column | str) -> Column:
    """Text -> double, NULL unless the text is a plain decimal number."""
    text = _col(c).cast("string")
    value = F.regexp_replace(text, r"^\s+|\s+$", "").try_cast("double")
    finite = F.abs(value) < F.lit(float("inf"))
    return F.when(text.rlike(DECIMAL_TEXT) & finite, value)


def to_double(c: Column | str, data_type: DataType) -> Column:
    """A cell of any source type as double: numbers as they are (NaN -> NULL), text parsed."""
    col = _col(c)
    if isinstance(data_type, NumericType):
        value = col.cast("double")
        return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)
    if isinstance(data_type, StringType):
        return parse_decimal(col)
    return parse_decimal(col.cast("string"))
