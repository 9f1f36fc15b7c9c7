"""Cleaning steps: filters, typed projections, column names, text and numbers."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from regiopanel.functions import parse_decimal
from regiopanel.operators.reshape import quoted

# How a typed projection reads each source column.
PARSE = "parse"        # text -> double (plain decimal numbers only), then the target type
TRUNCATE = "truncate"  # number -> integer, truncated toward zero, NULL on overflow


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is not NULL (an unparsable value still passes)."""
    return df.where(F.col(column).isNotNull())


def typed_projection(df: DataFrame, spec: Sequence[tuple[str, str, str | None, str | None]]) -> DataFrame:
    """One ``select`` from ``(source, name, type, how)`` entries.

    ``how`` is ``None`` (plain copy, or a safe cast when ``type`` is given),
    ``PARSE`` or ``TRUNCATE``. Casts never fail the job: a value that does
    not fit becomes NULL.
    """
    cols = []
    for source, name, dtype, how in spec:
        c = F.col(source)
        if how == PARSE:
            c = parse_decimal(c)
        if dtype is not None:
            c = c.try_cast(dtype)
        cols.append(c.alias(name))
    return df.select(*cols)


def coerce_numeric(df: DataFrame, columns: Iterable[str], suffix: str = "_num") -> DataFrame:
    """Add a parsed double next to each text column (unparsable -> NULL)."""
    return df.withColumns({f"{c}{suffix}": parse_decimal(F.col(c)) for c in columns})


def clean_name(name: str, drop_dots: bool = False) -> str:
    """Trim, lower-case and turn spaces into ``_`` (optionally drop dots)."""
    cleaned = name.strip().lower().replace(" ", "_")
    return cleaned.replace(".", "") if drop_dots else cleaned


def normalize_columns(df: DataFrame, drop_dots: bool = False) -> DataFrame:
    """Rename every column with :func:`clean_name`, keeping order and values.

    Two names that clean to the same text are an error, raised before any
    data is read.
    """
    names = [clean_name(c, drop_dots) for c in df.columns]
    seen: dict[str, str] = {}
    for original, cleaned in zip(df.columns, names):
        if cleaned in seen:
            raise ValueError(
                f"columns {seen[cleaned]!r} and {original!r} both clean to {cleaned!r}"
            )
        seen[cleaned] = original
    return df.toDF(*names)


def filter_like(df: DataFrame, column: str, contains: str, excludes: str | None = None) -> DataFrame:
    """Rows whose ``column`` contains ``contains`` and not ``excludes`` (case-sensitive, literal)."""
    cond = F.col(column).contains(contains)
    if excludes is not None:
        cond = cond & ~F.col(column).contains(excludes)
    return df.where(cond)


def filter_equals(df: DataFrame, column: str, value, keep: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; optionally keep only ``keep`` columns."""
    out = df.where(F.col(column) == F.lit(value))
    return out.select(*keep) if keep else out


def stringify_columns(df: DataFrame) -> DataFrame:
    """Every column as nullable text, names unchanged."""
    return df.select(*[F.col(quoted(c)).cast("string").alias(c) for c in df.columns])


def select_numeric(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Only the numeric columns, in order, minus ``exclude`` (e.g. key columns)."""
    skip = set(exclude)
    return df.select(
        *[quoted(f.name) for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in skip]
    )


def without_outer_space(column: str) -> Column:
    """The text without white space at either end."""
    return F.regexp_replace(column, r"^\s+|\s+$", "")


def composed_form(text: str) -> str:
    """Composed Unicode form: an accented letter is one character, however it was typed."""
    return unicodedata.normalize("NFC", text)


def matching_form(text: str) -> str:
    """What texts share that differ only in case, outer white space or Unicode form."""
    return composed_form(composed_form(text.strip()).casefold())


def with_text_form(df: DataFrame, column: str, name: str, form: Callable[[str], str]) -> DataFrame:
    """``df`` with ``form`` of the text in ``column`` as ``name``; NULL stays NULL.

    Spark has no function for Unicode forms. Only the distinct texts pass through Python, and the result
    is joined back, so a large table with few names stays on the JVM side.
    """

    @F.pandas_udf("string")
    def formed(texts: pd.Series) -> pd.Series:
        return texts.map(form)

    forms = df.select(F.col(column).alias("_text")).where("_text is not null").distinct().withColumn("_form", formed("_text"))
    return df.join(forms, F.col(column) == F.col("_text"), "left").withColumn(name, F.col("_form")).drop("_text", "_form")
