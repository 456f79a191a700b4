"""CSV export and import that keep text exactly as it is.

Spark's CSV defaults trim white space on write, and a reader without a schema infers
and reformats types. These options keep leading and trailing spaces, embedded double
quotes and non-ASCII letters, tell null (an empty field) from the empty string (``""``),
write NaN as ``NaN`` and keep timestamps to the microsecond.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

READ_OPTIONS = {
    **WRITE_OPTIONS,
    # An empty unquoted field is null; a quoted "" must stay the empty string, so no
    # text value may be taken as the null marker.
    "nullValue": "\u0000",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header row.

    By default every task writes its own part file in parallel. ``single_file`` gathers
    the finished rows into one part file: the rows are computed in parallel and only the
    final write runs in one task, which suits a dataset of one row per flight.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` with a declared schema; malformed rows fail the read."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
