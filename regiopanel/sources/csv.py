"""Headed CSV files: reading under a declared schema, writing with exact round trips.

Both sides use standard double-quote quoting (a quote inside a field is
doubled), NULL as an empty unquoted field and an empty string as ``""``.
Leading and trailing spaces are kept on both sides: Spark's CSV writer trims
them by default, which would silently change text such as ``"Region "``.
A large file is read by many tasks unless quoted fields may hold line breaks
(``multi_line``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from regiopanel.operators.reshape import quoted

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
}


# Spark's reader returns NULL for both an unquoted empty field and a quoted
# empty string when NULL is written as an empty field. Reading the quoted
# empty string as this marker, then mapping it back, keeps the two apart.
_EMPTY_MARK = "\u0000"


READ_OPTIONS = {
    **_COMMON,
    "emptyValue": _EMPTY_MARK,
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


#: Rows in a compressed file.
COMPRESSED_ROWS = 250_000


def read_csv(spark: SparkSession, path: str, schema: StructType | str, multi_line: bool = False) -> DataFrame:
    """Read headed CSV files with a declared schema (no inference pass).

    Columns are matched by header name, so their order in the files does not matter,
    as long as all files of a folder have the same. ``multi_line`` allows line breaks in
    quoted fields; each file is then read by one task.
    """
    wanted = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.read.options(**READ_OPTIONS, multiLine=multi_line)
    header = reader.csv(path).columns
    in_file = StructType([wanted[c] for c in header]) if sorted(header) == sorted(wanted.names) else wanted
    found = restore_empty_strings(reader.schema(in_file).csv(path))
    return found.select(*(F.col(quoted(c)) for c in wanted.names))


def restore_empty_strings(df: DataFrame) -> DataFrame:
    """Turn the quoted-empty marker of a CSV read back into empty strings."""
    return df.select(
        *[
            F.when(F.col(quoted(f.name)) == _EMPTY_MARK, F.lit("")).otherwise(F.col(quoted(f.name))).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(quoted(f.name))
            for f in df.schema.fields
        ]
    )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", compressed: bool = False) -> None:
    """Write ``df`` as headed CSV files (one header line per file).

    By default an existing ``path`` is an error; pass ``mode="overwrite"`` to
    replace an earlier export there. ``compressed`` files are gzipped, which takes a
    fraction of the space; each is read by one task, so they hold a bounded number of rows.
    """
    packing = {"compression": "gzip", "maxRecordsPerFile": COMPRESSED_ROWS} if compressed else {}
    (
        df.write.mode(mode)
        .options(**_COMMON, **packing)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
