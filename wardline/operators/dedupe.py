"""Deduplication in file order.

"First" always means file order ``(exported_at, file_name, row_no)``. The first row per
key is ``row_number() == 1`` over a window partitioned by the key; Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle, so every map task keeps only its first
row per key and a hot key (one patient or placeholder holding a large share of rows)
reaches the reducer as one row per map task, never as one huge window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.sources.tables import FILE_KEY, FILE_ORDER

_FIRST = "_first_row"


def drop_copies(df: DataFrame) -> DataFrame:
    """One row per ``(file_name, row_no)``: rows landed twice count once.

    Apply after filters and projections so the shuffle carries only the needed data.
    """
    return df.dropDuplicates(list(FILE_KEY))


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = FILE_ORDER,
    drop_null_keys: bool = False,
) -> DataFrame:
    """The first row per key in ``order``; other columns come from that row.

    Null is a key value unless ``drop_null_keys`` is set, in which case rows with any
    null key are removed first. Copies of a row are identical, so they need no
    separate pass.
    """
    keys = list(keys)
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    order = [c for c in order if c not in keys]
    payload = [c for c in df.columns if c not in keys and c not in order]
    window = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(_FIRST, F.row_number().over(window))
    return ranked.where(F.col(_FIRST) == 1).select(*keys, *order, *payload)


def flag_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    flag: str,
    order: Sequence[str] = FILE_ORDER,
) -> DataFrame:
    """Add ``flag``: true on the first row per key in ``order`` (null is a key value).

    The first rows are found per key as above and joined back on ``(file_name, row_no)``,
    which is nearly unique, so the join never concentrates a hot key in one task.
    """
    firsts = first_per_key(df.select(*keys, *order), keys, order).select(
        *[F.col(c) for c in FILE_KEY], F.lit(True).alias(flag)
    )
    return df.join(firsts, list(FILE_KEY), "left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )
