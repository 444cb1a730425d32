"""Checks and packing of vector columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, column: str = "embedding", zero: bool = True) -> tuple[DataFrame, int]:
    """Rows whose vector can be compared, and its length.

    Left out are null vectors, those with a null or non-finite component, those of another
    length than the commonest one (the longest of equally common ones) and, unless
    ``zero``, those with zeros only. Without any usable vector the length is 0.
    """
    v = F.col(column)

    def finite(x: Column) -> Column:
        x = x.cast("double")
        return F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))

    whole = vectors.where(v.isNotNull() & (F.size(v) > 0) & F.forall(v, finite))
    if not zero:
        whole = whole.where(F.exists(v, lambda x: x != 0))
    commonest = whole.groupBy(F.size(v).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = commonest.length if commonest else 0
    return whole.where(F.size(v) == length), length
