"""Tables of JSON files whose types are detected, not declared, and may change.

Each file's types are detected from that file alone. Files with the same types
lie together, partitioned by file name, and are never rewritten when later files
bring new fields or wider types. Reading puts all of them together: a field that
a file lacks is NULL for its rows, whole numbers become doubles where any file has
decimals, and other differing types become text. The order of uploads therefore
does not matter.

A log keeps each file's state and types. It decides which rows count, so a file
is added or replaced in the moment it is logged, and a load that stopped before is
done again.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sources import batches, bronze, files

NUMBERS = (T.LongType(), T.DoubleType())


def detected_types(spark: SparkSession, path: str) -> T.StructType:
    """The fields that a JSON-lines file fills: whole numbers are bigint, other
    numbers double, and times stay text."""
    reader = spark.read.option("mode", "FAILFAST").option("samplingRatio", "1.0").option("inferTimestamp", "false").option("dropFieldIfAllNull", "true")
    return reader.json(path).schema


def wider(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that holds the values of both."""
    if a == b:
        return a
    return T.DoubleType() if a in NUMBERS and b in NUMBERS else T.StringType()


def _folder(table_dir: str, types: str) -> str:
    return f"{table_dir}/types-{hashlib.sha256(types.encode()).hexdigest()[:16]}"


def upload(spark: SparkSession, paths: Sequence[str], table_dir: str) -> list[str]:
    """Adds the files that are new or changed, a changed file's rows in place of
    its earlier ones; returns their names."""
    done = {name: json.loads(text)["state"] for name, text in batches.notes(spark, bronze.load_log(table_dir)).items()}
    name = lambda path: path.rsplit("/", 1)[-1]
    states = {p: bronze.file_state(spark, p) for p in paths}
    todo = [p for p in paths if done.get(name(p)) != states[p]]
    alike: dict[str, list[str]] = {}
    for path in todo:
        alike.setdefault(detected_types(spark, path).json(), []).append(path)
    for types, group in alike.items():
        schema = T.StructType.fromJson(json.loads(types))
        if schema.fields:
            rows = spark.read.schema(schema).option("mode", "FAILFAST").json(group).select("*", files.source_file().alias(bronze.FILE_COLUMN))
            writer = rows.hint("rebalance", bronze.FILE_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(bronze.FILE_COLUMN).parquet(_folder(table_dir, types))
        batches.note(spark, bronze.load_log(table_dir), {name(p): json.dumps({"state": states[p], "types": types}) for p in group})
    return [name(p) for p in todo]


def _fields(schemas: Iterable[T.StructType]) -> dict[str, T.DataType]:
    found: dict[str, T.DataType] = {}
    for field in (f for schema in schemas for f in schema.fields):
        found[field.name] = wider(found.get(field.name, field.dataType), field.dataType)
    return found


def read(spark: SparkSession, table_dir: str, first: Sequence[str] = (), file_column: str = "src_file") -> DataFrame:
    """All rows with the fields that any file fills and the name of their file.
    Fields come in the order of ``first``, others after them by name."""
    alike: dict[str, set[str]] = {}
    for name, text in batches.notes(spark, bronze.load_log(table_dir)).items():
        alike.setdefault(json.loads(text)["types"], set()).add(name)
    schemas = {types: T.StructType.fromJson(json.loads(types)) for types in alike}
    fields = _fields(schemas.values())
    order = [*(c for c in first if c in fields), *sorted(c for c in fields if c not in first)]
    parts = []
    for types, names in alike.items():
        if schema := schemas[types].fields:
            stored = spark.read.schema(T.StructType([*schema, T.StructField(bronze.FILE_COLUMN, T.StringType())])).parquet(_folder(table_dir, types))
            if replaced := bronze.loaded_files(spark, _folder(table_dir, types)) - names:
                stored = stored.where(~F.col(bronze.FILE_COLUMN).isin(sorted(replaced)))
            own = {f.name for f in schema}
            columns = [(F.col(f"`{c}`") if c in own else F.lit(None)).cast(fields[c]).alias(c) for c in order]
            parts.append(stored.select(*columns, F.col(bronze.FILE_COLUMN).alias(file_column)))
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField(file_column, T.StringType())]))
    return reduce(DataFrame.unionByName, parts)


def with_fields(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with exactly the columns of ``schema``; missing ones are NULL."""
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])
