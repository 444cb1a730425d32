"""Per-division aggregates with a total row, and reshaping helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.constants import TOTAL_LABEL


def with_row(rows: DataFrame, keys: Sequence[str], always: DataFrame) -> DataFrame:
    """``rows`` plus a row of zeros for each key in ``always`` that they lack.

    Aggregates of no rows have no total row; reports show one all the same. Both sides
    hold a row per key, so this is one small shuffle.
    """
    measures = [c for c in rows.columns if c not in keys]
    zeros = [F.lit(0).cast(rows.schema[c].dataType).alias(c) for c in measures]
    stacked = rows.withColumn("_found", F.lit(1)).unionByName(
        always.select(*keys, *zeros, F.lit(0).alias("_found"))
    )
    return stacked.groupBy(*keys).agg(F.max(F.struct("_found", *measures)).alias("_row")).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in measures]
    )


def rollup_with_total(
    df: DataFrame,
    measures: Sequence[Column],
    key: str = "division",
    by: Sequence[str] = (),
    total_label: str = TOTAL_LABEL,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Aggregate per ``key`` and add one total row per ``by`` group.

    Uses ``rollup`` so the totals come from the same partial aggregation as the
    division rows; ``grouping`` tells the total apart from a real null key. The total
    row gets ``is_total`` true and ``key`` = ``total_label``. It is there, with zeros,
    even if no row is: once without ``by``, else for every row of ``groups``, which holds
    the ``by`` columns.
    """
    by = list(by)
    grouped = df.rollup(*by, key).agg(*measures, F.grouping(key).alias("_g_key"),
                                      *[F.grouping(b).alias(f"_g_{b}") for b in by])
    for b in by:
        grouped = grouped.where(F.col(f"_g_{b}") == 0).drop(f"_g_{b}")
    is_total = F.col("_g_key") == 1
    rows = grouped.select(
        *by,
        F.when(is_total, F.lit(total_label)).otherwise(F.col(key)).alias(key),
        is_total.alias("is_total"),
        *[c for c in grouped.columns if c not in (*by, key, "_g_key")],
    )
    if groups is None:
        if by:
            return rows
        groups = df.sparkSession.range(1)
    totals = groups.select(*by, F.lit(total_label).alias(key), F.lit(True).alias("is_total"))
    return with_row(rows, [*by, key, "is_total"], totals)


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
