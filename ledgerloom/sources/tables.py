"""Warehouse tables: whole replacement, reading, and rebuilding a range of days.

A table lives in a folder of versions. Replacing it writes a complete new
version folder, partitioned by the table's day column; Spark marks a version
complete with ``_SUCCESS`` when its job commits, and readers always take the
newest complete version. A reader therefore never sees a partly written
table, and a run that stops half-way leaves only an incomplete version that
nobody reads. Older versions stay for readers that are still open, until
:func:`expire_versions` removes them.

Rebuilding a range of days changes only those day partitions of the current
version: days with new rows are replaced in a way that survives a stop (see
:mod:`ledgerloom.sources.staging`), and days left without rows are emptied by a
static partition overwrite with no rows through a table registered over the
version's folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerloom.sources import staging


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_version_name() -> str:
    """Sortable, unique name of a new table version."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v-{now}-{uuid.uuid4().hex[:8]}"


# Version folders that this process began to write.
_written_here: set[str] = set()


def versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Paths of the complete versions of a table, newest first."""
    jvm, path, fs = _fs(spark, table_dir)
    if not fs.exists(path):
        return []
    complete = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v-"):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                complete.append(status.getPath().toString())
    return sorted(complete, key=lambda p: p.rsplit("/", 1)[-1], reverse=True)


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete version of a table, or None."""
    return next(iter(versions(spark, table_dir)), None)


def expire_versions(spark: SparkSession, table_dir: str, keep: Sequence[str]) -> list[str]:
    """Removes the versions of a table other than ``keep`` (names), complete or
    not, that this process wrote. Versions of other processes are never removed;
    their paths are returned, for whoever looks after the storage."""
    _, path, fs = _fs(spark, table_dir)
    foreign = []
    for status in fs.listStatus(path) if fs.exists(path) else []:
        name = status.getPath().getName()
        if name.startswith("v-") and name not in keep:
            if f"{table_dir.rstrip('/')}/{name}" in _written_here:
                fs.delete(status.getPath(), True)
            else:
                foreign.append(status.getPath().toString())
    return foreign


def replace_table(df: DataFrame, table_dir: str, day_column: str | None, gather: bool = True) -> str:
    """Writes ``df`` as a new complete version of the table, partitioned by
    ``day_column`` (which must be a column of ``df``); returns its path.

    The rows are rebalanced on the day column first: each day lands in few
    files, while adaptive execution splits an oversized day across tasks.
    Without ``gather`` rows are written where they are, which saves moving those
    that already lie together by day."""
    path = f"{table_dir.rstrip('/')}/{new_version_name()}"
    _written_here.add(path)
    if gather:
        df = df.hint("rebalance", *([day_column] if day_column else []))
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(day_column) if day_column else writer).parquet(path)
    return path


def read_table(spark: SparkSession, table_dir: str, schema: T.StructType, columns: Sequence[str] | None = None) -> DataFrame:
    """The current version of a table with ``schema`` (partition column
    included), selecting ``columns`` in order when given."""
    path = current_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete version of table {table_dir}")
    df = spark.read.schema(schema).parquet(path)
    return df.select(*columns) if columns else df


def _sql_type(t: T.DataType) -> str:
    return t.simpleString()


def _literal(value: dt.date | int | str | None) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def empty_partitions(spark: SparkSession, path: str, schema: T.StructType, column: str, values: Sequence[dt.date | str]) -> None:
    """Leaves the partitions of a stored table with these values of ``column``
    without rows."""
    empty_nested_partitions(spark, path, schema, [column], [(value,) for value in values])


def empty_nested_partitions(spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str], partitions: Sequence[tuple]) -> None:
    """Leaves partitions, each given by its values of ``columns``, without rows:
    a static partition overwrite with none, through a table registered over the
    folder for that step."""
    if not partitions:
        return
    name = f"ledgerloom_partitions_{uuid.uuid4().hex[:12]}"
    data_cols = [f for f in schema.fields if f.name not in columns]
    cols_sql = ", ".join(f"`{f.name}` {_sql_type(f.dataType)}" for f in [*data_cols, *[schema[c] for c in columns]])
    by = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE TABLE {name} ({cols_sql}) USING parquet PARTITIONED BY ({by}) LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        nothing = ", ".join(f"CAST(NULL AS {_sql_type(f.dataType)}) AS `{f.name}`" for f in data_cols)
        for values in partitions:
            spec = ", ".join(f"`{c}` = {_literal(v)}" for c, v in zip(columns, values))
            spark.sql(f"INSERT OVERWRITE {name} PARTITION ({spec}) SELECT {nothing} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _stored_days(spark: SparkSession, path: str, day_column: str) -> set[dt.date]:
    """Dates of the non-NULL day partitions present under a table folder."""
    jvm, p, fs = _fs(spark, path)
    prefix = f"{day_column}="
    out = set()
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name != f"{prefix}__HIVE_DEFAULT_PARTITION__":
            out.add(dt.date.fromisoformat(name[len(prefix):]))
    return out


def _rewrite_days(
    spark: SparkSession,
    version_path: str,
    schema: T.StructType,
    day_column: str,
    rows: DataFrame,
    clear: Callable[[dt.date], bool],
) -> None:
    """Replaces the day partitions that ``rows`` has rows for, and empties the
    stored days for which ``clear`` is true and ``rows`` has none. ``rows`` is
    computed once."""
    data_cols = [f for f in schema.fields if f.name != day_column]
    new = staging.Replacement(rows.select(*[f.name for f in data_cols], day_column), version_path, [day_column])
    refreshed = {r[0] for r in new.rows.select(day_column).distinct().collect()}
    emptied = sorted(d for d in _stored_days(spark, version_path, day_column) if clear(d) and d not in refreshed)
    if refreshed:
        new.apply()
    new.remove()
    empty_partitions(spark, version_path, T.StructType([*data_cols, T.StructField(day_column, T.DateType())]), day_column, emptied)


def overwrite_days(
    spark: SparkSession,
    version_path: str,
    schema: T.StructType,
    day_column: str,
    rows: DataFrame,
    start: dt.date,
    end: dt.date,
) -> None:
    """Makes the days ``start``..``end`` of a table version hold exactly
    ``rows`` (already limited to those days); other days are not touched.

    ``schema`` lists the data columns followed by the date-typed partition
    column ``day_column``."""
    _rewrite_days(spark, version_path, schema, day_column, rows, lambda d: start <= d <= end)


def replace_days(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    day_column: str,
    rows: DataFrame,
    days: set,
) -> None:
    """Makes the listed days (``None`` for the NULL day) of a day-partitioned
    table hold exactly ``rows``; the table is created when missing."""
    jvm, p, fs = _fs(spark, path)
    if not fs.exists(p):
        rows.select(*schema.fieldNames()).write.mode("errorifexists").partitionBy(day_column).parquet(path)
        return
    _rewrite_days(spark, path, schema, day_column, rows, lambda d: d in days)


def with_day(df: DataFrame, day_column: str, day) -> DataFrame:
    """Adds the partition column ``day_column`` computed by ``day``."""
    return df.withColumn(day_column, day)


