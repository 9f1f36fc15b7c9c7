"""SQL text over DataFrames, with bound parameters.

Values are bound as named parameters (``:name``), never pasted into the text,
so a value holding a quote matches literally. DataFrames are referenced as
``{name}`` and stay lazy: the statement becomes part of one Catalyst plan and
its result keeps its types. A failing statement raises.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, params: dict[str, Any] | None = None, **frames: DataFrame) -> DataFrame:
    """Run ``text`` with ``params`` bound and ``frames`` available as ``{name}``."""
    return spark.sql(text, args=params or None, **frames)
