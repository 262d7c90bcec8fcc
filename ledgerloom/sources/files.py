"""Readers of the daily landing files, always with an explicit schema.

Malformed input fails the read (``FAILFAST``) instead of becoming a row of
NULLs. Each reader adds the name of the file a row came from, taken from the
file-source metadata column, so bronze rows keep their provenance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import schemas

# CSV conventions of the landing files: RFC 4180 quoting (a quote inside a
# quoted field is doubled), a header line, UTF-8, nothing trimmed.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",  # columns in another order fail instead of loading swapped
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def source_file() -> Column:
    """Name (without folder) of the file a row was read from.

    The metadata column holds the name as it appears in the file's URI, with
    characters such as spaces and ``%`` percent-encoded; it is decoded back to
    the real name (a ``+`` is literal in a URI path, so it is kept)."""
    encoded = F.col("_metadata.file_name")
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def list_files(spark: SparkSession, folder: str, suffixes: Sequence[str] = ()) -> list[str]:
    """Full paths of the files directly in ``folder``, sorted by name, keeping
    those ending with one of ``suffixes``. Hidden files are skipped."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith((".", "_")) and (not suffixes or name.endswith(tuple(suffixes))):
            out.append(status.getPath().toString())
    return sorted(out, key=lambda p: p.rsplit("/", 1)[-1])


def read_json_lines(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """Newline-delimited JSON with ``schema``; ISO timestamps honour their offset."""
    df = spark.read.schema(schema).option("mode", "FAILFAST").json(list(paths))
    return df.select(*schema.fieldNames(), source_file().alias("_source_file"))


def read_csv(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """CSV with a header and ``schema``; an empty field is NULL."""
    df = spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(list(paths))
    return df.select(*schema.fieldNames(), source_file().alias("_source_file"))


def read_parquet(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """Parquet files read with ``schema`` (missing columns are NULL)."""
    df = spark.read.schema(schema).parquet(*paths)
    return df.select(*schema.fieldNames(), source_file().alias("_source_file"))


def read_feed(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Operational-feed lines; ``src_file`` names each line's file."""
    return read_json_lines(spark, paths, schemas.FEED_LINE).withColumnRenamed("_source_file", "src_file")


def read_events(spark: SparkSession, paths: Sequence[str], with_load_day: bool) -> DataFrame:
    """Web-event lines, with or without the arrival day."""
    return read_json_lines(spark, paths, schemas.EVENT_LINE_V2 if with_load_day else schemas.EVENT_LINE)


def read_catalog(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Catalog snapshots from Parquet and CSV files alike."""
    parquet = [p for p in paths if p.endswith(".parquet")]
    csv = [p for p in paths if not p.endswith(".parquet")]
    parts = []
    if parquet:
        parts.append(read_parquet(spark, parquet, schemas.CATALOG_ROW))
    if csv:
        parts.append(read_csv(spark, csv, schemas.CATALOG_ROW))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_fx(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The exchange-rate CSV; a value that does not parse fails the read."""
    return read_csv(spark, paths, schemas.FX_ROW)
