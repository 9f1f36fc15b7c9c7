"""Wide to long.

A wide table has id columns and then one value column per entity (here, one
per state). ``unpivot_wide`` turns every value column into a
``(label, value)`` row with Spark's ``unpivot``, which runs as a projection
inside each task: no shuffle. Value columns of mixed types (some text with
cells such as ``"N/A"`` or ``"12.3%"``) are first read as doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel.functions import to_double


def quoted(name: str) -> str:
    """A column reference that takes ``name`` literally (dots, spaces, backticks)."""
    return "`" + name.replace("`", "``") + "`"


def value_columns(df: DataFrame, ids: Sequence[str]) -> list[str]:
    id_set = set(ids)
    return [c for c in df.columns if c not in id_set]


def unpivot_wide(
    df: DataFrame,
    ids: Sequence[str],
    label: str = "state",
    value: str = "value",
) -> DataFrame:
    """One row per input row and value column; NULL cells are kept as rows."""
    values = value_columns(df, ids)
    types = {f.name: f.dataType for f in df.schema.fields}
    typed = df.select(
        *[F.col(quoted(c)) for c in ids],
        *[to_double(F.col(quoted(c)), types[c]).alias(c) for c in values],
    )
    if not values:
        return typed.select(*ids, F.lit(None).cast("string").alias(label), F.lit(None).cast("double").alias(value)).limit(0)
    return typed.unpivot([F.col(quoted(c)) for c in ids], [F.col(quoted(c)) for c in values], label, value)


def melt_drop_nulls(
    df: DataFrame,
    ids: Sequence[str],
    label: str = "state",
    value: str = "value",
) -> DataFrame:
    """``unpivot_wide`` without the empty (NULL or unreadable) cells."""
    return unpivot_wide(df, ids, label, value).where(F.col(value).isNotNull())
