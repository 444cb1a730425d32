"""KPI 24 without double counting: each teleconsultation closure pairs with one check-up at most.

Only the surname and the day decide who may pair, so the rows of a surname first shrink to
two counts for each calendar day. The best pairing of these counts is found in small
groups of days; the rows then take the pairs of their day in turn.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, deque
from math import inf

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.rates import pct_divided_first
from wardline.operators.joins import null_safe_join, prefixed
from wardline.operators.row_order import numbered
from wardline.operators.totals import rollup_with_total
from wardline.plans.checkups import passed_checkups
from wardline.plans.kpi24 import closures
from wardline.session import fresh_folder, ship_to_executors
from wardline.sources.tables import FILE_KEY, Tables

#: Days that may lie between a check-up and its closure.
MAX_LAG = 7


def pair_days(days: list[int], checkups: list[int], closed: list[int], max_lag: int = MAX_LAG) -> Counter:
    """How many check-ups of one day pair with closures of another, keyed by the places of both in the ascending ``days``.

    As many pairs as possible, with the fewest days between them: starting from pairs on
    the same day, the cheapest chains of changes that add a pair are applied until none is left.
    """
    pairs = Counter({(i, i): min(n) for i, n in enumerate(zip(checkups, closed)) if min(n)})
    spare = [n - pairs[i, i] for i, n in enumerate(checkups)]
    wanted = [n - pairs[i, i] for i, n in enumerate(closed)]
    near = [range(bisect_left(days, d - max_lag), bisect_right(days, d + max_lag)) for d in days]
    while True:
        cost = [0 if n else inf for n in spare]
        reached, giver, taker = [inf] * len(days), [-1] * len(days), [-1] * len(days)
        waiting = deque(i for i, n in enumerate(spare) if n)
        while waiting:
            i = waiting.popleft()
            for j in near[i]:
                if closed[j] and cost[i] + abs(days[i] - days[j]) < reached[j]:
                    reached[j], giver[j] = cost[i] + abs(days[i] - days[j]), i
                    for other in near[j]:  # a check-up that has a closure of day j may give it up for another
                        freed = reached[j] - abs(days[other] - days[j])
                        if pairs[other, j] and freed < cost[other]:
                            cost[other], taker[other] = freed, j
                            waiting.append(other)
        least = min((reached[j] for j, n in enumerate(wanted) if n), default=inf)
        if least == inf:
            return +pairs
        for end in [j for j, n in enumerate(wanted) if n and reached[j] == least]:  # each chain still open is as cheap as the first
            added, given, start = [(giver[end], end)], [], giver[end]
            while taker[start] >= 0:
                given.append((start, taker[start]))
                start = giver[taker[start]]
                added.append((start, given[-1][1]))
            n = min(spare[start], wanted[end], *[pairs[p] for p in given])
            spare[start] -= n
            wanted[end] -= n
            pairs.update(dict.fromkeys(added, n))
            pairs.subtract(dict.fromkeys(given, n))


def _paired_days(max_lag: int):
    @F.pandas_udf("array<array<bigint>>")
    def paired(days: pd.Series, checkups: pd.Series, closed: pd.Series) -> pd.Series:
        return pd.Series([
            [[d[i], d[j], n] for (i, j), n in pair_days(d, a, b, max_lag).items()]
            for d, a, b in ([c.tolist() for c in row] for row in zip(days, checkups, closed))
        ])

    return paired


def day_counts(checkup_rows: DataFrame, closure_rows: DataFrame) -> DataFrame:
    """``checkups`` and ``closures`` per ``surname`` and ``closed_on``."""
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = checkup_rows.select("surname", "closed_on", one.alias("checkups"), none.alias("closures")).unionByName(
        closure_rows.select("surname", "closed_on", none.alias("checkups"), one.alias("closures"))
    )
    return both.groupBy("surname", "closed_on").agg(F.sum("checkups").alias("checkups"), F.sum("closures").alias("closures"))


def paired_rows(checkup_rows: DataFrame, closure_rows: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """The best pairs of check-ups and closures with the same surname, naming the file and row of both.

    Both sides have ``file_name``, ``row_no``, ``surname`` (null equals null) and a
    ``closed_on`` that is never null. Returns ``surname``, ``lag_days`` and the keys of
    both rows, prefixed with ``checkup_`` and ``closure_``.
    """
    ship_to_executors(checkup_rows.sparkSession)
    in_order = Window.partitionBy("surname").orderBy("closed_on")  # a row for each calendar day at most
    apart = F.coalesce(F.datediff("closed_on", F.lag("closed_on").over(in_order)) > max_lag, F.lit(False))
    stretch = day_counts(checkup_rows, closure_rows).withColumn("apart", apart.cast("int")).select(
        "surname", F.sum("apart").over(in_order).alias("stretch"),
        F.struct(F.unix_date("closed_on").alias("day"), "checkups", "closures").alias("d"),
    )
    stretches = stretch.groupBy("surname", "stretch").agg(F.array_sort(F.collect_list("d")).alias("d")).where(
        F.exists("d", lambda d: d.checkups > 0) & F.exists("d", lambda d: d.closures > 0)
    )
    found = stretches.select("surname", F.explode(_paired_days(max_lag)(F.col("d.day"), F.col("d.checkups"), F.col("d.closures"))).alias("p"))
    pairs = found.select(
        "surname", F.date_from_unix_date(F.col("p")[0].cast("int")).alias("checkup_on"),
        F.date_from_unix_date(F.col("p")[1].cast("int")).alias("closure_on"), F.col("p")[2].alias("pairs"),
    )

    def in_turn(rows: DataFrame, side: str, other: str) -> DataFrame:
        """Rows of one side with the other side's day and their number among the pairs of both days."""
        before = Window.partitionBy("surname", f"{side}_on").orderBy(f"{other}_on").rowsBetween(Window.unboundedPreceding, -1)
        shares = prefixed(pairs.withColumn("start", F.coalesce(F.sum("pairs").over(before), F.lit(0))), "_")
        placed = numbered(rows.select(*FILE_KEY, "surname", "closed_on"), ["surname", "closed_on"], FILE_KEY, "place")
        number = F.col("place") - F.col("_start")
        taken = null_safe_join(placed, shares, [("surname", "_surname"), ("closed_on", f"_{side}_on")], "inner")
        return taken.where((number >= 0) & (number < F.col("_pairs"))).select(
            *[F.col(k).alias(f"{side}_{k}") for k in FILE_KEY], F.col("surname").alias(f"{side}_surname"),
            F.col("_checkup_on").alias(f"{side}_a"), F.col("_closure_on").alias(f"{side}_b"), number.alias(f"{side}_number"),
        )

    joined = null_safe_join(
        in_turn(checkup_rows, "checkup", "closure"), in_turn(closure_rows, "closure", "checkup"),
        [(f"checkup_{c}", f"closure_{c}") for c in ("surname", "a", "b", "number")], "inner",
    )
    return joined.select(
        F.col("checkup_surname").alias("surname"), F.abs(F.datediff("checkup_a", "checkup_b")).cast("long").alias("lag_days"),
        *[f"{side}_{k}" for side in ("checkup", "closure") for k in FILE_KEY],
    )


def paired_share(spark: SparkSession, folder: str, max_lag: int = MAX_LAG) -> DataFrame:
    """Check-ups, closures and pairs per surname and overall; the pairs themselves are written as a table."""
    tables = Tables(spark, folder)
    checkup_rows = passed_checkups(tables.checkups).withColumnRenamed("person", "surname")
    closure_rows = closures(tables.tele_closures).where("closed_on is not null")
    path = fresh_folder(spark, "kpi24-pairs")
    paired_rows(checkup_rows, closure_rows, max_lag).write.parquet(path)
    none = F.lit(0).cast("long")
    counts = day_counts(checkup_rows, closure_rows).select("surname", "checkups", "closures", none.alias("pairs"), none.alias("lag_days"))
    paired = spark.read.parquet(path).select(
        "surname", none.alias("checkups"), none.alias("closures"), F.lit(1).cast("long").alias("pairs"), "lag_days"
    )
    measures = [F.sum(c).alias(c) for c in ("checkups", "closures", "pairs", "lag_days")]
    out = rollup_with_total(counts.unionByName(paired), measures, key="surname")
    return out.withColumn("pct", pct_divided_first(F.col("pairs"), F.col("checkups")))
