"""Mixing sources to target weights by weighted fair queueing.

Each source offers its documents in shuffled order, over and over up to a number of
passes. A document's virtual finish time is the number of words its source has offered
up to and including it, divided by the source's weight. Taking documents in the order of
finish times until the budget is spent gives every source its weighted share; a source
that has run out leaves its share to the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.ordering import running_total, settled
from wardline.sources.tables import table_path

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
PASSES = 2
SEED = 7


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[int] = WEIGHTS, budget: float = BUDGET, passes: int = PASSES
) -> DataFrame:
    """Per source: ``source_rank``, ``source_size``, ``weight`` and ``target``.

    Sources sort by code point, null last, and take the weights in turn. The budget is a
    share of all sizes. Targets follow the weights but stop at ``passes`` times the
    source's size; what is over goes to the other sources by weight until none is above.

    With the sources sorted by the level (size over weight) at which they fill up, the
    common level of the rest is the largest, over all places in that order, of the budget
    left there divided by the weight left there.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = per_source.withColumn("source_rank", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.get(F.array(*map(F.lit, weights)), F.col("source_rank") % len(weights))
    )
    cap = F.col("source_size") * float(passes)
    filling = Window.orderBy(cap / F.col("weight"), "source_rank")
    everything = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * budget - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (
        ranked.withColumn("level", left / weight_left)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(F.col("level") * F.col("weight"), cap))
        .drop("level")
    )


def mix(
    documents: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    budget: float = BUDGET,
    passes: int = PASSES,
    seed: int = SEED,
) -> DataFrame:
    """How often the mix takes each document of ``(doc_id, source, size)``.

    Returns ``doc_id, size, source_size, target, copies`` (0 to ``passes``) and
    ``mix_order`` (the finish time of its first pass, null if it isn't taken), one row per
    document. The order is a hash of the id, so reruns agree. Documents without words cost
    nothing and are taken as their turn comes. Rows with equal ids are one document, with
    the source and size of the least of them.
    """
    sized = settled(
        documents.groupBy("doc_id").agg(F.min(F.struct("source", "size")).alias("least")).select("doc_id", "least.*")
    )
    targets = settled(source_targets(sized, weights, budget, passes))
    offered = running_total(
        sized.join(targets, sized.source.eqNullSafe(targets.source)).select(
            "doc_id", "size", "source_rank", F.xxhash64("doc_id", F.lit(seed)).alias("shuffle")
        ),
        ["source_rank", "shuffle", "doc_id", "size"],
        F.col("size"),
        "offered",
    )
    by_rank = Window.orderBy("source_rank").rowsBetween(Window.unboundedPreceding, -1)
    queues = targets.select(
        "source_rank", "source_size", "weight", "target",
        F.coalesce(F.sum("source_size").over(by_rank), F.lit(0)).alias("queue_start"),
    )
    finish = (
        F.col("offered") - F.col("queue_start") + F.col("size") + F.col("turn") * F.col("source_size")
    ) / F.col("weight")
    queued = (
        offered.join(queues, "source_rank")
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
        .select("doc_id", "size", "source_size", "target", "shuffle", "turn", finish.alias("finish"))
    )
    spent = running_total(queued, ["finish", "shuffle", "doc_id", "turn", "size"], F.col("size"), "spent")
    limit = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] * budget
    taken = F.col("spent") + F.col("size") <= limit
    return spent.groupBy("doc_id", "size", "source_size", "target").agg(
        F.count_if(taken).cast("int").alias("copies"), F.min(F.when(taken, F.col("finish"))).alias("mix_order")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 150% of all words takes."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "mix_order"
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """``documents`` as the mix takes them: repeated, left out or kept, with the same columns.

    Needs ``doc_id``, ``source`` and ``text``.
    """
    copies = mix(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    taken = copies.where("copies > 0").select(F.col("doc_id").alias("_taken_id"), F.col("copies").alias("_copies"))
    # A hash table of the ids lets the texts stream by unsorted.
    return (
        documents.join(taken.hint("shuffle_hash"), documents.doc_id.eqNullSafe(taken._taken_id))
        .withColumn("_turn", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .drop("_taken_id", "_copies", "_turn")
    )
