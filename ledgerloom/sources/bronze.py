"""Bronze tables that append daily files exactly once.

A bronze table is Parquet partitioned by the name of the file each row came
from. Loading a file therefore writes exactly one partition, and loading it
again replaces that partition with the same rows (dynamic partition
overwrite), so a retried or restarted load can never append a file twice.
A log beside the table keeps, for each file, its size and time of change when
it was last loaded. A file that is not in the log as it is now is loaded: new
files, files that changed since (also back to an earlier state), and those of a
load that stopped before it was recorded.
Spark stages each partition and moves it into place when the job commits, so
a reader never sees half of a file.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import schemas
from ledgerloom.sources import batches, files, tables

FILE_COLUMN = "_source_file"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def loaded_files(spark: SparkSession, table_dir: str, file_column: str = FILE_COLUMN) -> set[str]:
    """Names of the files already in a bronze table (its partition values)."""
    path, fs = _fs(spark, table_dir)
    if not fs.exists(path):
        return set()
    prefix = f"{file_column}="
    names = set()
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            names.add(unquote(name[len(prefix):]))
    return names


def load_log(table_dir: str) -> str:
    """Folder of the log of files loaded into a bronze table."""
    return f"{table_dir.rstrip('/')}_files"


def file_state(spark: SparkSession, path: str) -> str:
    """A file's size and time of change."""
    p, fs = _fs(spark, path)
    status = fs.getFileStatus(p)
    return f"{status.getLen()}|{status.getModificationTime()}"


def append_files(
    spark: SparkSession,
    paths: Sequence[str],
    reader: Callable[[SparkSession, Sequence[str]], DataFrame],
    table_dir: str,
    file_column: str = FILE_COLUMN,
) -> list[str]:
    """Loads the files of ``paths`` that are new or changed; returns their names.

    The first load creates the table, later ones add partitions, and a changed
    file's rows replace its earlier ones, even if none are left. A file without
    rows is recorded and adds nothing. Nothing is deduplicated inside a file."""
    done = batches.notes(spark, load_log(table_dir))
    name = lambda path: path.rsplit("/", 1)[-1]
    states = {p: file_state(spark, p) for p in paths}
    todo = [p for p in paths if done.get(name(p)) != states[p]]
    if not todo:
        return []
    rows = reader(spark, todo)
    loaded = loaded_files(spark, table_dir, file_column)
    if changed := [p for p in todo if name(p) in loaded]:
        left = {r[0] for r in reader(spark, changed).select(file_column).distinct().collect()}
        tables.empty_partitions(spark, table_dir, rows.schema, file_column, sorted({name(p) for p in changed} - left))
    # Tasks read whole files or ranges of one, so rows already lie together by file and need no shuffle.
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(file_column).parquet(table_dir)
    batches.note(spark, load_log(table_dir), {name(p): states[p] for p in todo})
    return [name(p) for p in todo]


def read_table(spark: SparkSession, table_dir: str, schema: T.StructType, keep_file: str | None = None) -> DataFrame:
    """Reads a bronze table with its schema; the file column is dropped unless
    ``keep_file`` names it (then it keeps that name). A table that has not
    received any file yet reads as empty."""
    full = T.StructType(list(schema.fields) + [T.StructField(FILE_COLUMN, T.StringType(), True)])
    path, fs = _fs(spark, table_dir)
    if fs.exists(path):
        df = spark.read.schema(full).parquet(table_dir)
    else:
        df = spark.createDataFrame([], full)
    if keep_file:
        return df.withColumnRenamed(FILE_COLUMN, keep_file)
    return df.drop(FILE_COLUMN)


# ------------------------------------------------------------ the four loads


def _feed_reader(spark, paths):
    return files.read_feed(spark, paths).withColumn(FILE_COLUMN, F.col("src_file")).drop("src_file")


def load_feed(spark: SparkSession, landing: str | Sequence[str], table_dir: str) -> list[str]:
    """Appends new ``*.jsonl`` feed files, plain or gzipped, to the bronze feed."""
    paths = files.list_files(spark, landing, [".jsonl", ".json", ".jsonl.gz", ".json.gz"]) if isinstance(landing, str) else list(landing)
    return append_files(spark, paths, _feed_reader, table_dir)


def read_feed_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The bronze feed: one row per loaded line, with ``src_file``, the name of
    its file before it was gzipped."""
    feed = read_table(spark, table_dir, schemas.FEED_LINE, keep_file="src_file")
    return feed.withColumn("src_file", F.regexp_replace("src_file", r"\.gz$", ""))


def load_events(spark: SparkSession, landing: str | Sequence[str], table_dir: str, with_load_day: bool) -> list[str]:
    """Appends new web-event files, plain or gzipped, to a bronze events table."""
    paths = files.list_files(spark, landing, [".jsonl", ".json", ".jsonl.gz", ".json.gz"]) if isinstance(landing, str) else list(landing)
    return append_files(spark, paths, lambda s, p: files.read_events(s, p, with_load_day), table_dir)


def read_events_table(spark: SparkSession, table_dir: str, with_load_day: bool) -> DataFrame:
    """A bronze events table, with ``load_day`` for the lateness variant."""
    return read_table(spark, table_dir, schemas.EVENT_LINE_V2 if with_load_day else schemas.EVENT_LINE)


def load_catalog(spark: SparkSession, landing: str | Sequence[str], table_dir: str) -> list[str]:
    """Appends new catalog snapshot files, Parquet or CSV, to the bronze catalog."""
    paths = files.list_files(spark, landing, [".parquet", ".csv"]) if isinstance(landing, str) else list(landing)
    return append_files(spark, paths, files.read_catalog, table_dir)


def read_catalog_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The bronze catalog: one row per loaded snapshot row."""
    return read_table(spark, table_dir, schemas.CATALOG_ROW)


def load_fx(spark: SparkSession, landing: str | Sequence[str], table_dir: str) -> list[str]:
    """Appends new rate CSV files to the bronze rates table."""
    paths = files.list_files(spark, landing, [".csv"]) if isinstance(landing, str) else list(landing)
    return append_files(spark, paths, files.read_fx, table_dir)


def read_fx_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The bronze rates: one row per loaded data line."""
    return read_table(spark, table_dir, schemas.FX_ROW)
