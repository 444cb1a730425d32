"""What each filter removes, in every order in which the filters may run.

The sets of filters already applied form a lattice; an order is a path through it and each
step an edge. Documents that fail the same filters behave alike, so they are counted once
per set of failed filters, and an edge's removals follow from these counts. Counting the
paths that reach and leave every state tells how many orders use an edge, which weighs its
removals for the Shapley value; the steps of single orders are read from the same edges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.ordering import settled
from wardline.sources.tables import table_path

_SPACES = r"[\x20\x09-\x0D]+"


def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """``(state, filter, orders)`` of every edge: bits of the filters applied before, bit of the next, orders using it."""
    full = 2**filters - 1
    bits = [1 << i for i in range(filters)]
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for state in range(1, full + 1):
        reaching[state] = sum(reaching[state ^ b] for b in bits if state & b)
    for state in reversed(range(full)):
        leaving[state] = sum(leaving[state | b] for b in bits if not state & b)
    return [(s, b, reaching[s] * leaving[s | b]) for s in range(full) for b in bits if not s & b]


def filter_steps(cells: DataFrame, filters: Sequence[str], losses: Sequence[str] = ()) -> DataFrame:
    """Every step of every filter order, per part.

    ``cells`` has ``part``, ``failed`` (bit i is set if filter i fails), ``n`` documents and
    for each name in ``losses`` how many of these count as such a loss; several rows may
    have the same part and bits. Returns ``part``, ``filter_order`` (names joined), ``step``
    from 1 and the counts ``kept`` after the step, ``removed`` by it, ``redundant`` (fail
    this filter but went earlier), ``unique_fails`` (fail this filter alone), ``<loss>_lost``
    and ``shapley``, the filter's removals summed over all orders. Parts have all steps,
    zeros included; no cells give no rows. Work grows with the factorial of the filters.
    """
    spark = cells.sparkSession
    edges = [F.struct(F.lit(s).alias("state"), F.lit(b).alias("bit"), F.lit(k).cast("long").alias("orders"))
             for s, b, k in lattice_edges(len(filters))]
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    gone = F.col("failed").bitwiseAND(F.col("state")) != 0

    def total(where: Column, what: str, name: str) -> Column:
        return F.sum(F.when(where, F.col(what)).otherwise(0)).cast("long").alias(name)

    counted = (
        cells.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("n", *losses)])
        .select("*", F.inline(F.array(*edges)))
        .groupBy("part", "state", "bit", "orders")
        .agg(
            total(~gone & ~fails, "n", "kept"), total(~gone & fails, "n", "removed"), total(gone & fails, "n", "redundant"),
            total(F.col("failed") == F.col("bit"), "n", "unique_fails"),
            *[total(~gone & fails, loss, f"{loss}_lost") for loss in losses],
        )
    )
    edge_counts = settled(counted)
    shapley = edge_counts.groupBy(F.col("part").alias("of_part"), F.col("bit").alias("of_bit")).agg(
        F.sum(F.col("orders") * F.col("removed")).alias("shapley")
    )
    steps = spark.createDataFrame(
        [("".join(filters[i] for i in order), at + 1, sum(1 << i for i in order[:at]), 1 << order[at])
         for order in permutations(range(len(filters))) for at in range(len(filters))],
        "filter_order string, step int, state int, bit int",
    )
    return (
        edge_counts.join(shapley, (F.col("part") == F.col("of_part")) & (F.col("bit") == F.col("of_bit")))
        .join(F.broadcast(steps), ["state", "bit"])  # one row per order and step
        .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                *[f"{loss}_lost" for loss in losses], "shapley")
    )


def text_filters(text: Column, words: Column, distinct_words: Column) -> Mapping[str, Column]:
    """When a text fails: too few words, too many repeats, too many capitals, signs of markup or code."""
    return {
        "A": words < 50,
        "B": 100 * distinct_words < 65 * words,
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failed_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, n, good, toxic``: documents of each source by the filters they fail.

    Bits 0 to 3 are those of ``text_filters``; bit 4 is set if a smaller ``doc_id`` has the
    same text. Only the first row of every text lacks it, so texts are compared by one
    minimum per digest and copies never meet. Null texts count as empty, null sources as
    the empty string; rows without an id come last, and of rows that repeat an id and its
    text one is the first. ``good`` and ``toxic`` count rows with ``labels`` of quality 1
    and toxic 1.
    """
    text = F.coalesce("text", F.lit(""))
    split = documents.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text"),
        F.array_remove(F.split(text, _SPACES), "").alias("words"),
    )
    checks = text_filters(F.col("text"), F.size("words"), F.size(F.array_distinct("words"))).values()
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(checks)), F.lit(0))
    known = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")
    )
    rows = settled(
        split.select("doc_id", "part", failed.alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest"))
        .join(known, F.col("doc_id") == F.col("labelled"), "left")
        .select("digest", F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "part", "failed",
                                   F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")).alias("row"))
    )
    firsts = rows.groupBy("digest").agg(F.min("row").alias("row"))
    copy = F.col("row.failed").bitwiseOR(F.lit(16))

    def cells(of: DataFrame, failed: Column, sign: int) -> DataFrame:
        return of.groupBy(F.col("row.part").alias("part"), failed.alias("failed")).agg(
            (sign * F.count(F.lit(1))).alias("n"), (sign * F.sum("row.good")).alias("good"), (sign * F.sum("row.toxic")).alias("toxic")
        )

    return cells(rows, copy, 1).unionByName(cells(firsts, copy, -1)).unionByName(cells(firsts, F.col("row.failed"), 1))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Five filters over all documents, in all 120 orders, per source."""
    documents, labels = (spark.read.parquet(table_path(folder, name)) for name in ("documents", "labels"))
    return filter_steps(failed_filters(documents, labels), "ABCDE", losses=("good", "toxic"))
