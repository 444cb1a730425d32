"""Document fingerprints by I-Match over several randomised lexicons.

The lexicon holds the terms whose inverse document frequency lies in a band: neither words
that stand everywhere nor those of a few documents tell copies apart reliably. The first
part of a fingerprint is one hash over the sorted distinct terms that a document has in the
lexicon. As any edit changes it, further hashes cover random subsets of the lexicon, small
enough for the document's size that many of them miss the edited terms.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.ordering import bounds_passed
from wardline.llm.terms import split_terms
from wardline.session import ship_to_executors
from wardline.sources.tables import table_path

#: The lexicon's terms stand in at least and at most such a share of all documents.
RARE, COMMON = 0.0005, 0.1
#: Documents with fewer terms of the lexicon use all their terms.
FEW_TERMS = 8
LEXICONS = 48
_COUNTED_TERMS = 1_000_000
_BLOCK = 20_000
_ODD = np.random.default_rng(7).integers(1, 2**62, LEXICONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _hashes(terms: set[bytes]) -> np.ndarray:
    """Sorted 64-bit hashes of distinct terms."""
    found = np.fromiter(map(xxhash.xxh64_intdigest, terms), dtype=np.uint64, count=len(terms))
    found.sort()
    return found


def _drawn(terms: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Which lexicon subsets hold which terms: numbers of both, by subset, then by term."""
    found = []
    for start in range(0, max(len(terms), 1), _BLOCK):
        at, lexicons = np.nonzero(terms[start : start + _BLOCK, None] * _ODD < min(limit, 2**64 - 1))
        found.append((lexicons, at + start))
    lexicons, at = map(np.concatenate, zip(*found))
    order = np.argsort(lexicons, kind="stable")
    return lexicons[order], at[order]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def counted() -> pa.RecordBatch:
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, counts), dtype=np.uint64, count=len(counts))
        numbers = np.fromiter(counts.values(), dtype=np.int64, count=len(counts))
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(numbers)], ["term", "n"])

    for batch in batches:
        for text in batch.column(0).cast(pa.binary()):
            counts.update(set(split_terms(text.as_py())))
            if len(counts) > _COUNTED_TERMS:
                yield counted()
                counts.clear()
    yield counted()


def lexicon(documents: DataFrame, rare: float = RARE, common: float = COMMON) -> np.ndarray:
    """Sorted hashes of the terms that between ``rare`` and ``common`` of all documents have.

    These are at most the mean number of distinct terms per document divided by ``rare``,
    however many documents there are.
    """
    ship_to_executors(documents.sparkSession)
    rows = documents.count()
    terms = documents.select("text").mapInArrow(_count_terms, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    kept = terms.where(F.col("n").between(rare * rows, common * rows)).select("term").toArrow()
    return np.sort(kept.column(0).to_numpy().view(np.uint64))


def fingerprint(text: bytes | None, lexicon: np.ndarray) -> str:
    """Fingerprint of a UTF-8 text as hex digits.

    16 digits hash all its terms in the lexicon, two tell how finely subsets are drawn, and
    four each hash what the text has of a subset (0000: nothing), for two degrees of
    fineness. A text without terms counts as one term; empty and null texts have none.
    """
    terms = _hashes(set(split_terms(text)) or ({text} if text else set()))
    if len(lexicon):
        known = terms[lexicon[np.searchsorted(lexicon, terms).clip(max=len(lexicon) - 1)] == terms]
        terms = known if len(known) >= FEW_TERMS else terms
    fineness = len(terms).bit_length()
    lexicons, at = _drawn(terms, 2 ** (64 - fineness))
    parts = []
    for kept in (np.ones(len(at), bool), terms[at] * _ODD[lexicons] < 2 ** (63 - fineness)):
        ends = np.searchsorted(lexicons[kept], np.arange(LEXICONS + 1)) * 8
        data = terms[at[kept]].tobytes()
        parts += [xxhash.xxh32_intdigest(data[a:b]) % 0xFFFF + 1 if b > a else 0 for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
    return f"{xxhash.xxh64_hexdigest(terms.tobytes())}{fineness:02x}{np.array(parts, dtype='>u2').tobytes().hex()}"


def likeness(a: str, b: str) -> float:
    """Share of equal hashes, 0 to 1, among the lexicon subsets of which either text has terms.

    Texts whose numbers of terms are too far apart to be near copies have none in common.
    """
    if a == b:
        return 1.0
    level = int(a[16:18], 16) - int(b[16:18], 16)
    if abs(level) > 1:
        return 0.0
    x, y = (np.frombuffer(bytes.fromhex(s[18:]), dtype=">u2") for s in (a, b))
    x, y = x[LEXICONS * max(-level, 0) :], y[LEXICONS * max(level, 0) :]
    x, y = x[: len(y)], y[: len(x)]
    told = (x != 0) | (y != 0)
    return float((x == y)[told].mean()) if told.any() else 0.0


def _print_all(words):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), words.value) for t in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.string())], ["doc_id", "fingerprint"])

    return run


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row; the lexicon is that of all ``documents``."""
    spark = documents.sparkSession
    ship_to_executors(spark)
    words = spark.sparkContext.broadcast(lexicon(documents))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_print_all(words), f"doc_id {kind}, fingerprint string")


def with_successors(documents: DataFrame) -> DataFrame:
    """``doc_id, text`` in runs of ascending ids, each ended by a row that begins the next run.

    That row has ``extra`` set; the last run ends with the first row of all. So every row
    but the extra ones finds its successor right behind it in its own task, and texts are
    shuffled once. Needs ids; of rows that repeat one, texts decide the order.
    """
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / (4 * tasks) for i in range(1, 4 * tasks)]
    ends = documents.agg(F.min("doc_id").alias("first"), F.percentile_approx("doc_id", shares, 100_000).alias("cuts")).first()
    bounds = sorted({c for c in ends.cuts or [] if c > ends.first})
    run = bounds_passed(F.col("doc_id"), F.lit(bounds)) if bounds else F.lit(0)
    before = F.when(F.col("doc_id") == ends.first, len(bounds)).when(F.col("doc_id").isin(bounds), run - 1)
    places = F.array(F.struct(run.alias("run"), F.lit(False).alias("extra")), F.struct(before.alias("run"), F.lit(True).alias("extra")))
    return (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.inline(places)).where("run is not null")
        .repartition("run").sortWithinPartitions("run", "extra", "doc_id", "text")
    )


def edited(text: str, following: str) -> str:
    """A text whose last quarter is replaced by as much of the beginning of another."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def _compare(words):
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compared(row: tuple, following: tuple) -> tuple:
        changed = edited(row[1], following[1]).encode("utf-8", "replace")
        own, other = row[2], fingerprint(changed, words.value)
        return row[0], len(row[1]), hashlib.sha256(changed).hexdigest(), own, other, likeness(own, other), likeness(own, following[2])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            done = []
            for doc_id, text, place, extra in zip(*(c.to_pylist() for c in batch.columns)):
                row = doc_id, text, fingerprint(text.encode("utf-8", "replace"), words.value), place
                if waiting and waiting[3] == place:
                    done.append(compared(waiting, row))
                waiting = None if extra else row
            columns = zip(*done) if done else [[]] * len(names)
            kinds = [batch.schema.types[0], pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return run


def edit_robustness(documents: DataFrame) -> DataFrame:
    """How far fingerprints survive an edit, and how far unrelated documents resemble each other.

    Every text is compared with itself after its last quarter is replaced by the beginning
    of the document with the next id (after the last: the first), and with that document.
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited``
    and ``near_next``. Null texts count as empty. No rows give no rows.
    """
    spark = documents.sparkSession
    ship_to_executors(spark)
    words = spark.sparkContext.broadcast(lexicon(documents))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return with_successors(documents).mapInArrow(
        _compare(words), f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double",
    )


def document_edit_robustness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edit_robustness(spark.read.parquet(table_path(folder, "documents")))
