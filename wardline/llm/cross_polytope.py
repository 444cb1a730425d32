"""Approximate nearest neighbours by cross-polytope hashing.

Every table turns the unit vectors by its own pseudo-random rotation, three rounds of sign
flips and a fast Hadamard transform, and files each under its nearest signed axis. A query
looks under its nearest few axes in every table and ranks what it finds there by exact
distance. One that finds too few neighbours there is compared with all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.ordering import settled
from wardline.llm.vectors import usable
from wardline.session import ship_to_executors
from wardline.sources.tables import table_path

TABLES = 24
PROBES = 5
SEED = 11
#: Rows of one bucket that are searched together.
BUCKET_ROWS = 4_096


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of rows whose length is a power of two."""
    n, step = rows.shape[1], 1
    while step < n:
        halves = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack((halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]), axis=2).reshape(-1, n)
        step *= 2
    return rows


def nearest_axes(points: np.ndarray, table: int, count: int) -> np.ndarray:
    """Numbers of the ``count`` nearest signed axes of every row in a table's rotation, nearest first.

    Axis ``i`` has number ``2i`` in the positive and ``2i + 1`` in the negative direction.
    """
    size = 1 << (points.shape[1] - 1).bit_length()
    turned = np.zeros((len(points), size))
    turned[:, : points.shape[1]] = points
    signs = np.random.default_rng((SEED, table)).choice([-1.0, 1.0], (3, size))
    for flip in signs:
        turned = hadamard(turned * flip)
    signed = np.stack((turned, -turned), axis=2).reshape(len(points), -1)
    return np.argsort(-signed, axis=1, kind="stable")[:, :count]


def _points(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _hash(tables: int, probes: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                points = _points(frame.point)
                points /= np.abs(points).max(axis=1, keepdims=True)  # the length doesn't matter, but mustn't overflow
                axes = np.stack([nearest_axes(points, t, probes) for t in range(tables)], axis=1)
                yield frame.assign(axes=list(axes.reshape(len(frame), -1).astype(np.int32)))

    return run


def _rank(k: int):
    """Ranks rows that come bucket by bucket, the queries of each first."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, asked = None, []
        for frame in frames:
            parts = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
            for key, rows in frame.groupby(["table", "axis", "part"]):
                if key != bucket:
                    bucket, asked = key, []
                queries, base = rows[rows.asked], rows[~rows.asked]
                asked += zip(queries.id, queries.point)
                if not len(base) or not asked:
                    continue
                ids, points = base.id.to_numpy(), _points(base.point)
                for query, point in asked:
                    apart = np.sqrt(((points - np.asarray(point, np.float64)) ** 2).sum(axis=1))
                    near = np.lexsort((ids, apart))[: k + 1]
                    near = near[ids[near] != query][:k]
                    parts.append(pd.DataFrame({"query_id": query, "vec_id": ids[near], "score": apart[near]}))
            yield pd.concat(parts)

    return run


def _ranked(base: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score`` of the ``k`` nearest rows of ``base`` for the queries in each bucket ``table, axis, part``."""
    columns, bucket = ["id", "point"], ["table", "axis", "part"]
    tasks = int(base.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        base.select(*bucket, F.lit(False).alias("asked"), *columns)
        .unionByName(asked.select(*bucket, F.lit(True).alias("asked"), *columns))
        .repartition(tasks, *bucket)
        .sortWithinPartitions(*bucket, F.desc("asked"))
        .mapInPandas(_rank(k), "query_id long, vec_id long, score double")
    )


def _compared_with_all(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The same as ``_ranked``, over all vectors in blocks."""
    blocks = max(1, -(-vectors.count() // BUCKET_ROWS))
    everywhere = [F.lit(0).alias("table"), F.lit(0).alias("axis")]
    base = vectors.select("id", "point", *everywhere, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("part"))
    asked = queries.select("id", "point", *everywhere, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("part"))
    return _ranked(base, asked, k)


def nearest(vectors: DataFrame, is_query: str, k: int, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each row where ``is_query`` holds.

    ``vectors`` has ``id`` (unique) and ``point`` (array of numbers). The score is the
    Euclidean distance of the vectors as given; ties go to the smaller id and a row isn't
    its own neighbour. Directions decide where a row is filed, so vectors of very unequal
    lengths are found less well. Vectors that ``usable`` leaves out, zeros among them, take
    no part. Buckets with many rows are searched in parts, each for all their queries. Every
    query gets ``k`` rows if there are as many others.
    """
    ship_to_executors(vectors.sparkSession)
    vectors, _ = usable(vectors.select("id", "point"), "point", zero=False)
    kind = vectors.schema["point"].dataType.simpleString()
    filed = settled(vectors.mapInPandas(_hash(tables, probes), f"id long, point {kind}, axes array<int>"))
    probe = F.posexplode("axes").alias("place", "axis")
    opened = filed.select("id", "point", probe).withColumn("table", F.expr(f"place div {probes}"))
    base = opened.where(f"place % {probes} = 0")
    parts = base.groupBy("table", "axis").agg(F.ceil(F.count(F.lit(1)) / BUCKET_ROWS).cast("int").alias("parts"))
    parts = F.broadcast(settled(parts))  # two rows per dimension and table at most
    split = base.join(parts, ["table", "axis"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    asked = opened.where(is_query).join(parts, ["table", "axis"]).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    found = settled(_ranked(split, asked, k).groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    served = found.groupBy(F.col("query_id").alias("id")).count().where(F.col("count") >= k)
    short = settled(filed.where(is_query).select("id", "point").join(served, "id", "left_anti"))
    if not short.isEmpty():
        found = found.unionByName(_compared_with_all(filed, short, k))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings found for every 100th one."""
    embeddings = spark.read.parquet(table_path(folder, "embeddings"))
    return nearest(embeddings.select(F.col("vec_id").alias("id"), F.col("embedding").alias("point")), "id % 100 = 0", 10)
