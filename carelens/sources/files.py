"""CSV extracts and summaries: lossless writes, declared-schema reads, stacking of files with differing columns.

The files are plain CSV with a header and quotes doubled inside quotes.  Null is an empty
field and empty text is a pair of quotes; blanks, line breaks, quotes and
microseconds stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_FORMAT = {
    "header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_WRITE = CSV_FORMAT | {"nullValue": "", "emptyValue": '""'}
#: The reader marks an empty field with this text, so it is the only one that can't be stored.
NULL_MARK = "\x00null"
CSV_READ = CSV_FORMAT | {"nullValue": NULL_MARK, "emptyValue": "", "multiLine": True}
#: Files with line breaks inside values are read by one task each, so they are kept small.
ROWS_PER_FILE = 500_000


def read_csv_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV folder written by ``write_csv_table``, with a declared schema (no inference pass).

    The schema lists the file's columns in order, followed by any partition
    columns (folders such as ``discharge_year=2014``).  The header is checked
    against the declared names, so a column added or moved fails the read
    instead of shifting values.
    """
    return spark.read.schema(schema).options(**CSV_READ, enforceSchema=False, mode="FAILFAST").csv(path)


def write_csv_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as CSV with a header, one folder per partition value when ``partition_by`` is given."""
    writer = df.write.mode("overwrite").options(**CSV_WRITE, maxRecordsPerFile=ROWS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def stack_frames(frames: list[DataFrame]) -> DataFrame:
    """Stack tables by column name; a column missing from some of them is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_csv_tables(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """Read CSV folders whose columns may differ and stack them.

    Each folder has the columns that its header names, in any order and with the types that
    ``schema`` declares for them.  Columns that a folder lacks are null; one that ``schema``
    lacks is an error, so that nothing is lost unnoticed.
    """
    frames = []
    for path in paths:
        header = spark.read.options(**CSV_READ).csv(path).columns
        frames.append(read_csv_table(spark, path, StructType([schema[name] for name in header])))
    names = {name for frame in frames for name in frame.columns}
    return stack_frames(frames).select(*(f"`{f.name}`" for f in schema if f.name in names))
