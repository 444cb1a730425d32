"""Shards cut along a Hilbert curve over several metadata columns.

Rows near each other on the curve are near in every column, so a shard's minimum and
maximum of each column stay tight and a filter on any of them skips most shard files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.llm.ordering import running_total, settled
from wardline.sources.tables import table_path

BITS = 4
SHARDS = 24


def _curve_steps(dims: int) -> tuple[list[int], list[int]]:
    """Per orientation and corner of a cell: the corner's place on the curve, the orientation inside it.

    An orientation is the corner where the curve enters the cell and the axis it leaves
    along; both follow from the Gray code that visits the corners.
    """
    corners = 1 << dims

    def rotated(x: int, by: int) -> int:
        by %= dims
        return (x << by | x >> (dims - by)) & (corners - 1)

    gray = [i ^ (i >> 1) for i in range(corners)]
    place_of = {g: i for i, g in enumerate(gray)}
    entry = [0] + [gray[(i - 1) // 2 * 2] for i in range(1, corners)]
    trailing_ones = [(~i & (i + 1)).bit_length() - 1 for i in range(corners)]
    axis_at = [0] + [trailing_ones[i if i % 2 else i - 1] % dims for i in range(1, corners)]
    places, inner = [], []
    for orientation in range(corners * dims):
        start, axis = divmod(orientation, dims)
        for corner in range(corners):
            place = place_of[rotated(corner ^ start, -(axis + 1))]
            places.append(place)
            inner.append((start ^ rotated(entry[place], axis + 1)) * dims + (axis + axis_at[place] + 1) % dims)
    return places, inner


def curve_index(bins: Sequence[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of the cell with these bin numbers (0 to 2**bits - 1)."""
    corners = 1 << len(bins)
    places, inner = (F.array(*map(F.lit, x)) for x in _curve_steps(len(bins)))
    path = F.array(*[
        sum((F.shiftright(b, level).bitwiseAND(1) * (1 << i) for i, b in enumerate(bins)), F.lit(0))
        for level in reversed(range(bits))
    ])
    return F.aggregate(
        path,
        F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("step")),
        lambda at, corner: F.struct(
            (at.index * corners + F.get(places, at.step + corner)).cast("long").alias("index"),
            (F.get(inner, at.step + corner) * corners).alias("step"),
        ),
        lambda at: at.index,
    )


def _as_number(column: str, kind: T.DataType) -> Column:
    """A number in the order of the column's values."""
    if isinstance(kind, (T.DateType, T.TimestampNTZType)):
        return F.unix_micros(F.col(column).cast("timestamp")).cast("double")
    return F.nanvl(F.col(column).cast("double"), F.lit(None))


def _with_text_places(kept: DataFrame, column: str) -> DataFrame:
    """``kept`` with ``place_<column>``: how many rows have a smaller text there; null for null."""
    text = F.col(f"row.{column}")
    counts = kept.where(text.isNotNull()).groupBy(text.alias("_text")).agg(F.count(F.lit(1)).alias("_rows"))
    places = running_total(counts, ["_text"], F.col("_rows"), f"place_{column}").drop("_rows")
    return kept.join(places, text == F.col("_text"), "left").drop("_text")


def _bin(number: Column, cuts: Sequence[float]) -> Column:
    """How many of the cuts a number exceeds; null exceeds none."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda cut: F.coalesce(number > cut, F.lit(False))))


def hilbert_shards(
    rows: DataFrame, dims: Sequence[str], tie: str, shards: int = SHARDS, bits: int = BITS
) -> DataFrame:
    """``rows`` with ``curve`` (long), ``shard`` (int, from 0) and ``slot`` (long, from 0 in each shard).

    Every column in ``dims`` is cut into ``2**bits`` bins that hold about as many rows
    each. Rows are sorted by the Hilbert index of their bins, then by a hash of ``tie``
    (an id), and the order is cut into runs whose row counts differ by one at most. Nulls
    and NaN go to the first bin. No rows give no rows. Columns already named ``curve``,
    ``shard`` or ``slot`` are replaced. Pass ids and metadata only; ``write_shards`` joins
    wide rows back.
    """
    kept = settled(rows.drop("curve", "shard", "slot").select(F.struct("*").alias("row")))
    texts = [d for d in dims if isinstance(rows.schema[d].dataType, (T.StringType, T.BinaryType))]
    for d in texts:
        kept = _with_text_places(kept, d)
    kept = settled(kept) if texts else kept
    numbers = {
        d: F.col(f"place_{d}").cast("double") if d in texts else _as_number(f"row.{d}", rows.schema[d].dataType) for d in dims
    }
    shares = [i / 2**bits for i in range(1, 2**bits)]
    cuts = kept.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.percentile_approx(x, shares, 10_000).alias(f"cuts{i}") for i, x in enumerate(numbers.values())],
    ).first()
    bins = [_bin(x, cuts[f"cuts{i}"] or []) for i, x in enumerate(numbers.values())]
    placed = running_total(
        kept.select(
            "row", curve_index(bins, bits).alias("curve"), F.xxhash64(f"row.{tie}").alias("mix"), F.col(f"row.{tie}").alias("tie")
        ),
        ["curve", "mix", "tie"],
        F.lit(1).cast("long"),
        "place",
    )
    n = max(cuts.n, 1)
    return (
        placed.withColumn("shard", F.expr(f"place * {shards} div {n}").cast("int"))
        .withColumn("slot", F.expr(f"place - (shard * {n}L + {shards - 1}) div {shards}"))
        .select("row.*", "curve", "shard", "slot")
    )


def write_shards(rows: DataFrame, placement: DataFrame, key: str, folder: str) -> None:
    """Write ``rows`` as one sorted Parquet file per shard under ``folder/shard=N``.

    ``placement`` is the result of ``hilbert_shards`` for the same rows; ``key`` is unique.
    """
    places = placement.select(key, "shard", "slot")
    (
        rows.drop("shard", "slot").join(places, key)
        .repartition("shard").sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard").mode("overwrite").parquet(folder)
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of equal row count, along a curve over source, language and length."""
    text = F.col("text")
    documents = spark.read.parquet(table_path(folder, "documents")).select(
        "doc_id", "source", "lang", "n_chars",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
    )
    return hilbert_shards(documents, ["source", "lang", "n_chars"], "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )
