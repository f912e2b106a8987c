"""Headed delimited text (CSV / TSV) readers and writers.

Spark's CSV defaults are lossy for free text: they trim padding, turn quoted
empty strings into nulls and split records on newlines.  The options here make
a write followed by a read an exact round trip: every field is quoted, quotes
are doubled, records may span lines, padding is kept, the empty string is
written as ``""`` and null as the marker :data:`NULL_MARKER`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Written for null values; text equal to it reads back as null.
NULL_MARKER = "\\N"


def _common(sep: str) -> dict[str, str]:
    return {
        "header": "true",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "nullValue": NULL_MARKER,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
    }


def write_delimited(df: DataFrame, path: str, sep: str = "\t", partition_by: Sequence[str] = (),
                    mode: str = "overwrite") -> None:
    """Write headed delimited text, overwriting ``path`` by default."""
    writer = df.write.mode(mode).options(**_common(sep)).option("quoteAll", "true") \
        .option("emptyValue", '""').option("lineSep", "\n")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_delimited(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | None,
                   sep: str = "\t", mode: str = "PERMISSIVE") -> DataFrame:
    """Read headed delimited text written by :func:`write_delimited` (or alike).

    With ``schema`` None every column is read as a string.
    """
    reader = spark.read.options(**_common(sep)).option("multiLine", "true") \
        .option("emptyValue", "").option("mode", mode)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)
