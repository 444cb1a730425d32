"""SimHash near-duplicates by exact tiled comparison of fingerprints.

Equal fingerprints collapse first. The distinct ones are packed into tiles by population
count; two fingerprints within ``radius`` bits differ in population count by ``radius`` at
most, so only tiles that close are compared, with exclusive-or and bit counts over whole
blocks. A comparison returns the links that join its fingerprints into groups, not every
pair, so thousands of near copies stay a few thousand rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.ordering import settled
from wardline.operators.components import connected_components
from wardline.session import ship_to_executors
from wardline.sources.tables import table_path

WORDS = 4
RADIUS = 4
TILE = 65_536
SEED = 42
_ROWS, _COLUMNS = 64, 8_192


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z count as lower case and words end at ASCII white space. A text of fewer words is
    one shingle; a text without words has fingerprint zero. A bit is set if it is set in
    over half of the shingles' XXH64 hashes.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(words, len(tokens)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], SEED) for a, b in zip(starts[: len(tokens) - last].tolist(), ends[last:].tolist())],
        dtype="<u8",
    )
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    return run


def merge_linked(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions ``a[i]`` and ``b[i]`` and all they are linked to one label, the smallest."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return
        np.minimum.at(label, np.maximum(la, lb)[apart], np.minimum(la, lb)[apart])
        while (label[label] != label).any():
            label[:] = label[label]


def tile_links(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Links ``(n, 2)`` that join all fingerprints of two tiles that lie within ``radius`` bits."""
    both = np.concatenate((left, right))
    same = np.array_equal(left, right)
    label = np.arange(len(both))
    for i in range(0, len(left), _ROWS):
        rows = left[i : i + _ROWS, None]
        for j in range(i // _COLUMNS * _COLUMNS if same else 0, len(right), _COLUMNS):
            near = np.bitwise_count(rows ^ right[None, j : j + _COLUMNS]) <= radius
            if near.any():
                a, b = np.nonzero(near)
                merge_linked(label, a + i, b + j + len(left))
    linked = np.flatnonzero(label != np.arange(len(both)))
    links = np.stack((both[linked], both[label[linked]]), axis=1)
    return links[links[:, 0] != links[:, 1]]


def _compare(radius: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for left, right in zip(frame.left, frame.right):
                links = tile_links(np.asarray(left).view(np.uint64), np.asarray(right).view(np.uint64), radius)
                yield pd.DataFrame(links.view(np.int64), columns=["x", "y"])

    return run


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links ``(x, y)`` joining the distinct fingerprints in ``print`` that differ in ``radius`` bits at most."""
    spark = prints.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = prints.select("print", F.bit_count("print").alias("ones"))
    pieces = counted.groupBy("ones").agg(F.ceil(F.count(F.lit(1)) / tile).alias("pieces"))
    tiles = settled(
        counted.join(F.broadcast(pieces), "ones")  # 65 rows at most
        .groupBy("ones", F.pmod(F.xxhash64("print"), "pieces").alias("piece"))
        .agg(F.collect_list("print").alias("prints"))
    )
    names = tiles.select(F.col("ones").alias("right_ones"), F.col("piece").alias("right_piece"))
    partners = F.explode(F.sequence("ones", F.col("ones") + radius)).alias("right_ones")
    left = (
        tiles.select("ones", "piece", partners, F.col("prints").alias("left"))
        .join(names, "right_ones")
        .where("right_ones > ones or right_piece >= piece")
        .select("left", "right_ones", "right_piece")
        .repartition(tasks, "right_ones", "right_piece")
    )
    right = tiles.select(
        F.col("ones").alias("right_ones"), F.col("piece").alias("right_piece"), F.col("prints").alias("right")
    ).repartition(tasks, "right_ones", "right_piece")
    pairs = left.join(right, ["right_ones", "right_piece"]).select("left", "right")
    return pairs.mapInPandas(_compare(radius), "x long, y long")


def near_duplicates(documents: DataFrame, words: int = WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in ``radius`` bits at most are linked; a component
    is all that links reach, named by its smallest ``doc_id``. Texts without words (null
    too) share fingerprint zero and so one component. Needs ``doc_id`` and ``text``; other
    columns are ignored. No rows give no rows.
    """
    ship_to_executors(documents.sparkSession)
    printed = settled(documents.select("doc_id", "text").mapInArrow(_fingerprints(words), "id long, print long"))
    firsts = settled(printed.groupBy("print").agg(F.min("id").alias("first_id")))
    links = fingerprint_links(firsts, radius)
    groups = connected_components(
        firsts.select(F.col("print").alias("node")), links
    ).withColumnsRenamed({"node": "print", "component": "group"})
    members = settled(firsts.join(groups, "print"))
    names = members.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = members.join(names, "group").select("print", "component_id")
    return printed.join(named, "print").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The document with the smallest id of each component, with all its columns.

    Of rows that repeat an id and its text one stays. Rows without an id can't be named by
    a component and all stay.
    """
    firsts = near_duplicates(documents).where("doc_id = component_id").select(F.col("doc_id").alias("_kept_id"))
    kept = documents.join(firsts, documents.doc_id == F.col("_kept_id"), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(documents.where("doc_id is null"))
