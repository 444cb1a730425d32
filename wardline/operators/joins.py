"""Join helpers for weak, nullable person keys.

Reports link people by names and dates that may be missing on both sides; a missing
patronymic must still link, so keys compare null-safe (``<=>``). Spark plans ``<=>``
pairs as ordinary equi-join keys, so these joins stay sort-merge or broadcast hash joins
and AQE can split skewed key partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_condition(pairs: Sequence[tuple[str, str]]) -> Column:
    """``l1 <=> r1 AND l2 <=> r2 ...`` over column names that are distinct on both sides."""
    return reduce(lambda a, b: a & b, [F.col(l).eqNullSafe(F.col(r)) for l, r in pairs])


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    pairs: Sequence[tuple[str, str]],
    how: str,
) -> DataFrame:
    """Join where each ``(left_col, right_col)`` pair matches null to null."""
    return left.join(right, null_safe_condition(pairs), how)


def prefixed(df: DataFrame, prefix: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Rename columns with a prefix so both sides of a join keep distinct names."""
    columns = list(columns) if columns is not None else df.columns
    return df.select(*[F.col(c).alias(prefix + c) for c in columns])


def key_multiplicity(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key: turns a many-side into one row per key before a join.

    When only pair counts are needed, joining to multiplicities gives the same sums as
    the full pair join without materialising the pairs.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
