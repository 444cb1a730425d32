"""Ranked lexical search for many queries at once, sharing what they have in common.

Queries of one block are taken apart together: the pair of terms that most queries share
becomes one node, and so on with nodes, until no two queries share a pair. The nodes form a
graph in which a query is the sum of a few of them. Documents are read once and keep only
the block's terms; for each run of documents every node's partial scores are added up once
and used by all queries above it. A task keeps the best documents per query, so what is
left to sort is small.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, chain, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.ordering import settled
from wardline.llm.terms import split_terms
from wardline.session import ship_to_executors
from wardline.sources.tables import table_path

NEAREST = 10
#: Queries are answered in blocks of so many; each block reads all documents once.
BLOCK_QUERIES = 250
#: Longer queries are summed term by term: pairs grow with the square of the terms.
LONG_QUERY = 300
_CELLS = 4_000_000


def shared_sums(queries: Sequence[set]) -> tuple[list[tuple], list[set]]:
    """Pairs to add up, and each query as a set of leaves and of such pairs' numbers.

    ``queries`` are sets of leaves, which are no integers. Pair ``i`` adds two leaves or
    earlier pairs and is used by two queries at least. Equal queries share all their terms.
    """
    left = [set(q) for q in queries]
    users: dict[frozenset, set[int]] = defaultdict(set)
    common = {part for part, n in Counter(chain.from_iterable(queries)).items() if n > 1}
    for i, parts in enumerate(left):
        for pair in combinations(parts & common if len(parts) <= LONG_QUERY else (), 2):
            users[frozenset(pair)].add(i)
    waiting = [(-len(u), str(sorted(map(str, p))), p) for p, u in users.items() if len(u) > 1]
    heapq.heapify(waiting)
    pairs: list[tuple] = []
    while waiting:
        count, name, pair = heapq.heappop(waiting)
        using = users[pair]
        if len(using) < 2:
            continue
        if len(using) != -count:
            heapq.heappush(waiting, (-len(using), name, pair))
            continue
        node, added = len(pairs), set()
        pairs.append(tuple(pair))
        for i in list(using):
            rest = left[i] - pair
            for other in rest:
                for old in pair:
                    users[frozenset((old, other))].discard(i)
                users[frozenset((node, other))].add(i)
                added.add(other)
            left[i] = rest | {node}
        del users[pair]
        for other in added:
            pair = frozenset((node, other))
            if len(users[pair]) > 1:
                heapq.heappush(waiting, (-len(users[pair]), str(sorted(map(str, pair))), pair))
    return pairs, left


class Plan:
    """How one block's queries add up: numbers of the arrays to add in order, and the parts of each query."""

    def __init__(self, queries: Sequence[bytes]):
        leaves = [self._leaves(text) for text in queries]
        self.terms = sorted({term for parts in leaves for term, _ in parts})
        at = {term: i for i, term in enumerate(self.terms)}
        pairs, parts = shared_sums(leaves)

        def place(part) -> int:
            return len(at) + part if isinstance(part, int) else at[part[0]]

        self.sums = [(place(a), place(b)) for a, b in pairs]
        self.parts = [np.array(sorted(map(place, p)), dtype=np.int64) for p in parts]

    @staticmethod
    def _leaves(text: bytes) -> set[tuple[bytes, int]]:
        """A query's terms; repeats are told apart by number, as each counts."""
        return {(term, k) for term, times in Counter(split_terms(text)).items() for k in range(times)}


def _count_terms(terms):
    """Length of every document and how often it has the block's terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {term: i for i, term in enumerate(terms.value)}
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                words = split_terms(text.as_py())
                at, n = np.unique(np.array([number[w] for w in words if w in number], dtype=np.int32), return_counts=True)
                lengths.append(len(words))
                found.append(at)
                times.append(n.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))],
                ["doc_id", "n", "terms", "times"],
            )

    return run


def _best(plan, weights, k: int):
    """The ``k`` best documents of a task for each query."""

    def scores(rows: pa.RecordBatch) -> np.ndarray:
        """Scores of all queries (rows) for some documents (columns)."""
        own = plan.value
        terms, times = (rows.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
        document = np.repeat(np.arange(len(rows)), pc.list_value_length(rows.column(2)).to_numpy())
        m = rows.column(1).to_numpy()[document]
        sums = np.zeros((len(own.terms) + len(own.sums), len(rows)), dtype=np.int64)
        sums[terms, document] = weights.value[terms] * (1_000_000_000 * times // (1000 * times + 8 * m))
        for node, (a, b) in enumerate(own.sums, len(own.terms)):
            np.add(sums[a], sums[b], out=sums[node])
        return np.array([sums[parts].sum(axis=0) for parts in own.parts])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, kind = plan.value, None
        best: list[list[tuple]] = [[] for _ in own.parts]
        width = _CELLS // (len(own.terms) + len(own.sums) + 1) + 1
        for batch in batches:
            kind = batch.schema.types[0]
            for rows in (batch.slice(start, width) for start in range(0, len(batch), width)):
                ids = rows.column(0).to_pylist()
                for found, row in zip(best, scores(rows)):
                    hits = np.flatnonzero(row >= (found[-1][0] if len(found) == k else 1))
                    if len(hits) > k:
                        hits = hits[row[hits] >= np.partition(row[hits], -k)[-k]]
                    if len(hits):
                        found += [(int(row[i]), ids[i]) for i in hits]
                        found.sort(key=lambda f: (-f[0], f[1] is None, f[1]))
                        del found[k:]
        out = [(i, doc, score) for i, found in enumerate(best) for score, doc in found]
        if out:
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), kind, pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return run


def _search_block(documents: DataFrame, queries: list, k: int) -> DataFrame:
    """``query`` (place in ``queries``), ``rank``, ``doc_id`` and ``score`` for one block of query texts."""
    spark = documents.sparkSession
    plan = Plan(queries)
    kind = documents.schema["doc_id"].dataType.simpleString()
    counted = settled(documents.select("doc_id", "text").mapInArrow(
        _count_terms(spark.sparkContext.broadcast(plan.terms)), f"doc_id {kind}, n long, terms array<int>, times array<int>"
    ))
    total = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # the block's terms at most
    weights = np.array(
        [math.floor(1000 * math.log((2 * total.documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(plan.terms))], dtype=np.int64
    )
    found = (
        counted.where(F.size("terms") > 0)
        .select("doc_id", F.expr(f"25L + 75L * n * {total.documents}L div {max(total.terms, 1)}L").alias("m"), "terms", "times")
        .mapInArrow(_best(spark.sparkContext.broadcast(plan), spark.sparkContext.broadcast(weights), k), f"query int, doc_id {kind}, score long")
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(documents: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """The ``k`` documents that score highest for each query: ``item_id, rank, doc_id, score``.

    ``documents`` has ``doc_id`` and ``text``, ``queries`` ``item_id`` and ``text``. A term's
    weight is ``floor(1000 ln((2N + 2) / (2 df + 1)))`` for N documents with terms, of which
    df have it. A document where it stands tf times adds that weight times ``10**9 tf div
    (1000 tf + 8 m)`` for each time the query has the term, with ``m = 25 + 75 n N div L`` for
    a document of n among L terms. Only scores above 0 count; equal ones go by ``doc_id``.
    Null texts have no terms. Of rows that repeat an ``item_id`` the first text in order
    counts. Rows that repeat a ``doc_id`` are documents of their own.
    """
    spark = documents.sparkSession
    ship_to_executors(spark)
    texts = queries.groupBy("item_id").agg(F.min("text").alias("text")).where("text is not null").orderBy("item_id")
    kind = queries.schema["item_id"].dataType.simpleString()
    blocks = [spark.createDataFrame([], f"item_id {kind}, rank int, doc_id {documents.schema['doc_id'].dataType.simpleString()}, score long")]
    for block in batched(texts.toLocalIterator(), BLOCK_QUERIES):
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(block)], f"query int, item_id {kind}")
        found = _search_block(documents, [row.text.encode("utf-8", "replace") for row in block], k)
        blocks.append(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, blocks)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that resemble each benchmark item most."""
    return search(*(spark.read.parquet(table_path(folder, name)) for name in ("documents", "benchmark")))
