"""Row places, trailing sums and pairs of check-ups and closures, against plain versions of each."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta
from functools import cache

import pytest
from conftest import data_folder, rows_of
from pyspark.sql import Window
from pyspark.sql import functions as F

from wardline.operators.row_order import numbered, trailing_sum
from wardline.plans.kpi24_pairs import pair_days, paired_rows, paired_share


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_trailing_sums_equal_a_plain_window(spark, block):
    """One group holds most rows, one has fewer rows than are summed, and null is a group."""
    rows = spark.range(400).select(
        F.when(F.col("id") < 300, "large").when(F.col("id") < 303, "small").alias("g"), (F.col("id") * 37 % 101).alias("o"), "id"
    )
    last = Window.partitionBy("g").orderBy("o", "id")
    plain = rows.select("*", F.when(F.row_number().over(last) >= 5, F.sum("id").over(last.rowsBetween(-4, 0))).alias("s"))
    assert rows_of(trailing_sum(rows, ["g"], ["o", "id"], F.col("id"), 5, "s", block)) == rows_of(plain)
    places = rows.select("*", (F.row_number().over(last) - 1).alias("p"))
    assert rows_of(numbered(rows, ["g"], ["o", "id"], "p")) == rows_of(places)
    assert trailing_sum(rows.limit(0), ["g"], ["o", "id"], F.col("id"), 5, "s").count() == 0


def best(a: list[int], b: list[int], max_lag: int) -> tuple[int, int]:
    """Most pairs, and minus their fewest days, by trying everything on single rows."""

    @cache
    def rest(i: int, used: int) -> tuple[int, int]:
        if i == len(a):
            return 0, 0
        ways = [rest(i + 1, used)]
        for j, day in enumerate(b):
            if not used >> j & 1 and abs(a[i] - day) <= max_lag:
                pairs, lag = rest(i + 1, used | 1 << j)
                ways.append((pairs + 1, lag - abs(a[i] - day)))
        return max(ways)

    return rest(0, 0)


def test_pairs_of_days_equal_trying_everything():
    chance = random.Random(5)
    for _ in range(400):
        a, b = ([chance.randrange(12) for _ in range(chance.randrange(7))] for _ in range(2))
        days = sorted({*a, *b})
        pairs = pair_days(days, [a.count(d) for d in days], [b.count(d) for d in days], 3)
        for side, rows in enumerate((a, b)):
            assert all(sum(n for p, n in pairs.items() if p[side] == i) <= rows.count(d) for i, d in enumerate(days))
        lags = [(abs(days[i] - days[j]), n) for (i, j), n in pairs.items()]
        assert all(lag <= 3 for lag, _ in lags)
        assert (sum(n for _, n in lags), -sum(lag * n for lag, n in lags)) == best(a, b, 3)


def test_each_row_is_in_one_pair_at_most(spark):
    chance, first = random.Random(6), date(2026, 9, 1)

    def rows(name, n):
        made = [(name, i, chance.choice(["А", "Б", None]), first + timedelta(chance.randrange(60))) for i in range(n)]
        return made, spark.createDataFrame(made, "file_name string, row_no long, surname string, closed_on date")

    (checkups, a), (closures, b) = rows("a", 300), rows("b", 200)
    found = paired_rows(a, b).collect()
    assert len({r.checkup_row_no for r in found}) == len({r.closure_row_no for r in found}) == len(found)
    counts = defaultdict(lambda: ([0] * 60, [0] * 60))
    for side, made in enumerate((checkups, closures)):
        for _, _, surname, day in made:
            counts[surname][side][(day - first).days] += 1
    for r in found:
        one, other = checkups[r.checkup_row_no], closures[r.closure_row_no]
        assert one[2] == other[2] == r.surname and abs((one[3] - other[3]).days) == r.lag_days <= 7
    assert len(found) == sum(sum(pair_days(list(range(60)), *c).values()) for c in counts.values())


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_paired_share_adds_up(spark, size):
    rows = paired_share(spark, data_folder(size)).collect()
    total = [r for r in rows if r.is_total]
    assert len(total) == 1 and total[0].surname == "ВСЕГО" and total[0].pairs > 0
    for column in ("checkups", "closures", "pairs", "lag_days"):
        assert sum(r[column] for r in rows if not r.is_total) == total[0][column]
    assert all(r.pairs <= min(r.checkups, r.closures) and r.lag_days <= 7 * r.pairs for r in rows)
