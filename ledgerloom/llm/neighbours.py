"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

The vectors are dealt to shards, each with hash tables of its own: a table cuts
random projections into cells. A query visits the cells of each table in the
order of their estimated chance to hold a neighbour, its own and perturbed ones
alike, until it has seen a set share of the shard, and enough rows for a full
answer. The candidates of all tables are merged and ranked by their exact inner
product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_ROWS = 65_536
TABLES = 4
PROJECTIONS = 6
CELL_WIDTH = 1.0
VISITED = 0.25


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) of the rows that can take part: no null or non-finite
    component, not all zero, and of the table's usual length."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    length = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    return rows.filter(F.size("vector") == (length or 0))


def _matrix(table: pa.Table, name: str = "vector") -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def candidates(base: np.ndarray, queries: np.ndarray, tables: int, projections: int, width: float, visited: float, least: int, seed: int) -> np.ndarray:
    """For each query which rows of ``base`` it meets, at least ``least`` if there
    are so many; both hold unit vectors."""
    random = np.random.default_rng(seed)
    met = np.zeros((len(queries), len(base)), bool)
    for _ in range(tables):
        direction = random.normal(size=(base.shape[1], projections))
        shift = random.uniform(0, width, projections)
        cells, cell, size = np.unique(np.floor((base @ direction + shift) / width), axis=0, return_inverse=True, return_counts=True)
        place = queries @ direction + shift
        chance = np.zeros((len(queries), len(cells)))
        for j in range(projections):  # the chance that a neighbour's projection falls into the cell, by a logistic curve
            low = 1.7 * (cells[:, j] * width - place[:, j : j + 1])
            chance += np.log(1 / (1 + np.exp(-low - 1.7 * width)) - 1 / (1 + np.exp(-low)) + 1e-12)
        order = np.argsort(-chance, axis=1)
        before = np.cumsum(size[order], axis=1) - size[order]
        seen = np.zeros_like(chance, bool)
        np.put_along_axis(seen, order, before < max(visited * len(base), least), axis=1)
        met |= seen[:, cell.ravel()]
    return met


def nearest(
    base: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding", shard_rows: int = SHARD_ROWS,
    tables: int = TABLES, projections: int = PROJECTIONS, width: float = CELL_WIDTH, visited: float = VISITED, seed: int = 7,
    query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """query_id, rank from 1, id and score of each query's ``k`` nearest rows.

    Nearness is the inner product of the vectors as given, in double precision;
    ties go to the smaller id. A row is no neighbour of itself (same id). Null,
    zero, non-finite and odd-sized vectors take no part on either side; an
    empty side gives an empty result. A task compares one shard with a block of
    about ``query_rows`` queries.
    """
    rows = usable(base, id_column, vector_column)
    # of equal vectors only the smallest ids can be among a query's nearest
    copies = Window.partitionBy("vector").orderBy("id")
    rows = rows.withColumn("_copy", F.row_number().over(copies)).filter(F.col("_copy") <= k + 1).drop("_copy")
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    count, longest = rows.agg(F.count("*"), F.max(size)).first()
    shards = max(1, -(-count // shard_rows))
    asked = usable(queries, id_column, vector_column)
    blocks = max(1, -(-asked.count() // query_rows))
    dealt_to = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = rows.withColumn("shard", dealt_to(shards)).withColumn("block", each_of(blocks))
    asked = asked.withColumn("block", dealt_to(blocks)).withColumn("shard", each_of(shards))

    def search(shard: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if shard.num_rows and wanted.num_rows:
            ids, vectors = shard["id"].to_numpy(), _matrix(shard)
            # one more component makes all base vectors equally long, so that near means a large inner product
            scaled = vectors / longest
            level = np.column_stack((scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))))
            least = k + int(np.unique(ids, return_counts=True)[1].max())  # a query's own rows do not count
            for begin in range(0, wanted.num_rows, 512):
                part = wanted.slice(begin, 512)
                asking = _matrix(part)
                unit = np.column_stack((asking / np.linalg.norm(asking, axis=1, keepdims=True), np.zeros(len(asking))))
                met = candidates(level, unit, tables, projections, width, visited, least, seed)
                for query_id, vector, row in zip(part["id"].to_pylist(), asking, met):
                    near = np.flatnonzero(row & (ids != query_id))
                    score = np.einsum("ij,j->i", vectors[near], vector)  # equal rows get equal scores, unlike with @
                    if len(near) > k:
                        close = score >= np.partition(score, -k)[-k]
                        near, score = near[close], score[close]
                    best = np.lexsort((ids[near], -score))[:k]
                    found.append((np.full(len(best), query_id), ids[near[best]], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, ["query_id", id_column, "score"])

    found = dealt.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(search, f"query_id long, {id_column} long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_column)))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", id_column, "score")
