"""Loading feed files that hold damaged lines.

Good lines go to the bronze feed; the others are kept as they came, with their
file and what is wrong with them. Both tables append each file once and on
their own, so a load that stopped between them is completed by the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import schemas
from ledgerloom.sources import batches, bronze, files

MALFORMED, BAD_VALUE = "malformed", "bad_value"
QUARANTINE = T.StructType([T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])


def is_json(text: Column) -> Column:
    """Whether a text is one JSON value and nothing else. A number after it, in an
    array of both, shows text behind the value that parsers would overlook."""
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",7]")))
    return F.coalesce(F.try_variant_get(listed, "$[1]", "string") == "7", F.lit(False)) & F.try_variant_get(listed, "$[2]", "variant").isNull()


def checked_lines(spark: SparkSession, paths: Sequence[str], schema: T.StructType = schemas.FEED_LINE) -> DataFrame:
    """Each line of JSON-lines files with ``row``, its values, and ``reason``:
    NULL for a good line, :data:`MALFORMED` if it is not JSON, :data:`BAD_VALUE` if
    it is no object or a value does not fit its column. Blank lines are no lines."""
    lines = spark.read.text(list(paths)).select(F.col("value").alias("line"), files.source_file().alias(bronze.FILE_COLUMN)).where("trim(line) != ''")
    with_failure = T.StructType([*schema.fields, T.StructField("_failure", T.StringType())])
    row = F.from_json("line", with_failure, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_failure"})
    fits = F.ltrim("line").startswith("{") & F.col("row").isNotNull() & F.col("row._failure").isNull()
    reason = F.when(~is_json(F.col("line")), MALFORMED).when(~fits, BAD_VALUE)
    return lines.withColumn("row", row).withColumn("reason", reason)


def load_feed(spark: SparkSession, paths: Sequence[str], table_dir: str, quarantine_dir: str) -> list[str]:
    """Appends the good lines of new and changed feed files to the bronze feed and
    the others to the quarantine table; returns the names of the files loaded."""
    def bad(s: SparkSession, p: Sequence[str]) -> DataFrame:
        return checked_lines(s, p).where("reason IS NOT NULL").select("line", "reason", bronze.FILE_COLUMN)

    def good(s: SparkSession, p: Sequence[str]) -> DataFrame:
        fields = [F.col("row")[name].alias(name) for name in schemas.FEED_LINE.fieldNames()]
        return checked_lines(s, p).where("reason IS NULL").select(*fields, bronze.FILE_COLUMN)

    set_aside = bronze.append_files(spark, paths, bad, quarantine_dir)
    return sorted({*set_aside, *bronze.append_files(spark, paths, good, table_dir)})


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """The lines set aside: ``line``, ``reason`` and ``src_file``."""
    return bronze.read_table(spark, quarantine_dir, QUARANTINE, keep_file="src_file")


def load_report(spark: SparkSession, table_dir: str, quarantine_dir: str) -> DataFrame:
    """For each loaded file its lines: all, loaded, malformed and with bad values."""
    names = [(name,) for name in batches.notes(spark, bronze.load_log(table_dir))]
    good = bronze.read_feed_table(spark, table_dir).groupBy("src_file").agg(F.count(F.lit(1)).alias("loaded"))
    bad = read_quarantine(spark, quarantine_dir).groupBy("src_file").agg(*[F.count_if(F.col("reason") == r).alias(r) for r in (MALFORMED, BAD_VALUE)])
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("loaded", MALFORMED, BAD_VALUE)]
    report = spark.createDataFrame(names, "src_file string").join(good, "src_file", "left").join(bad, "src_file", "left").select("src_file", *counts)
    return report.select("src_file", (F.col("loaded") + F.col(MALFORMED) + F.col(BAD_VALUE)).alias("lines"), "loaded", MALFORMED, BAD_VALUE)
