"""Exact top-k search by inner product with one KD-tree per shard.

Each shard of the vectors becomes a balanced tree of median splits whose nodes keep tight
bounding boxes. A query visits nodes in the order of the best score their box allows and
stops once that can't beat its kth score so far. Tasks go through several shards for one
block of queries and carry every query's kth score from shard to shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.ordering import settled
from wardline.llm.vectors import usable
from wardline.session import ship_to_executors
from wardline.sources.tables import table_path

SHARD_ROWS = 16_384
LEAF_ROWS = 128
QUERY_ROWS = 256
SHARDS_A_TASK = 16
SCALE = 256


class Tree:
    """KD-tree over integer vectors; node ``i`` has the children ``2i + 1`` and ``2i + 2``.

    A node is a run of rows and splits in the middle, so its place follows from its number.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.depth = max(0, int(np.ceil(np.log2(max(len(ids), 1) / leaf_rows))))
        order = np.arange(len(ids))
        nodes = 2 ** (self.depth + 1) - 1
        self.low, self.high = (np.zeros((nodes, points.shape[1])) for _ in range(2))
        self.runs = [(0, len(ids))] * nodes
        for node in range(nodes):
            start, end = self.runs[node]
            own = points[order[start:end]]
            self.low[node], self.high[node] = own.min(axis=0), own.max(axis=0)
            if 2 * node + 2 < nodes:
                middle = (start + end) // 2
                axis = int(np.argmax(self.high[node] - self.low[node]))
                order[start:end] = order[start:end][np.argpartition(own[:, axis], middle - start)]
                self.runs[2 * node + 1], self.runs[2 * node + 2] = (start, middle), (middle, end)
        self.ids, self.points = ids[order], points[order]

    def search(self, queries: np.ndarray, own_ids: np.ndarray, k: int, floors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(query's place, ids, scores)`` of the best ``k`` rows of every query that reach its floor."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        inner = 2**self.depth - 1
        for place, query in enumerate(queries):
            bound, floor = bounds[place], floors[place]
            ids, scores = np.empty(0, np.int64), np.empty(0)
            ahead = [(-bound[0], 0)]
            while ahead and -ahead[0][0] >= floor:
                node = heapq.heappop(ahead)[1]
                if node < inner:
                    for child in (2 * node + 1, 2 * node + 2):
                        heapq.heappush(ahead, (-bound[child], child))
                    continue
                start, end = self.runs[node]
                found = self.points[start:end] @ query
                good = (found >= floor) & (self.ids[start:end] != own_ids[place])
                if good.any():
                    ids = np.concatenate((ids, self.ids[start:end][good]))
                    scores = np.concatenate((scores, found[good]))
                    best = np.lexsort((ids, -scores))[:k]
                    ids, scores = ids[best], scores[best]
                    if len(ids) == k:
                        floor = max(floor, scores[-1])
            yield place, ids, scores


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _pack(frame: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"ids": [frame.id.to_numpy()], "points": [_matrix(frame.point).astype(np.int64).ravel()]})


def _packed_by(rows: DataFrame, column: str, size: int, count: int) -> tuple[DataFrame, int]:
    """One row per group of about ``size`` rows: its number, ids and vectors end to end."""
    groups = max(1, -(-count // size))

    def pack(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        return _pack(frame).assign(**{column: key[0]})[[column, "ids", "points"]]

    numbered = rows.withColumn(column, F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
    return numbered.groupBy(column).applyInPandas(pack, f"{column} int, ids array<long>, points array<long>"), groups


def _search(k: int, length: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, floors = None, None
        for frame in frames:
            for row in frame.itertuples():
                if row.block != block:
                    block, floors = row.block, np.full(len(row.query_ids), -np.inf)
                tree = Tree(row.ids, row.points.reshape(-1, length).astype(np.float64))
                parts = []
                for place, ids, scores in tree.search(
                    row.queries.reshape(-1, length).astype(np.float64), row.query_ids, k, floors
                ):
                    if len(ids) == k:
                        floors[place] = max(floors[place], scores[-1])
                    parts.append(pd.DataFrame({"query_id": row.query_ids[place], "vec_id": ids, "score": scores.astype(np.int64)}))
                yield pd.concat(parts)

    return run


def top_by_inner_product(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` rows with the highest inner product.

    Both have ``id`` (long) and ``point`` (array of whole numbers); ids are unique and a
    row isn't its own match. Ties go to the smaller id. With fewer than ``k`` others all are
    returned; no queries or no vectors give no rows. Scores are exact below 2**53. Vectors
    that ``usable`` leaves out take no part.
    """
    spark = vectors.sparkSession
    ship_to_executors(spark)
    vectors, length = usable(vectors.select("id", "point"), "point")
    queries = queries.select("id", "point").where((F.size("point") == length) & F.col("point").isNotNull())
    shards, shard_count = _packed_by(vectors, "shard", SHARD_ROWS, vectors.count())
    blocks, _ = _packed_by(queries, "block", QUERY_ROWS, queries.count())
    asked = blocks.select(
        "block", F.col("ids").alias("query_ids"), F.col("points").alias("queries"),
        F.explode(F.sequence(F.lit(0), F.lit(shard_count - 1))).alias("shard"),
    )
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    routed = (
        asked.join(settled(shards), "shard")
        .withColumn("leg", F.expr(f"shard div {SHARDS_A_TASK}"))
        .repartition(tasks, "block", "leg")
        .sortWithinPartitions("block", "shard")
        .select("block", "query_ids", "queries", "ids", "points")
    )
    found = routed.mapInPandas(_search(k, length), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 embeddings with the highest inner product for every 50th one, in steps of 1/256."""
    embeddings = usable(spark.read.parquet(table_path(folder, "embeddings")).select("vec_id", "embedding"))[0]
    whole = embeddings.select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("point"),
    )
    return top_by_inner_product(whole, whole.where("id % 50 = 0"), 5)
