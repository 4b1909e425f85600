"""Rivals, dated states and odds against plain versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pledgeworks.plans.competition import rivals
from pledgeworks.plans.history import odds

DAY = dt.date(2017, 5, 1)
T0 = dt.datetime(2018, 1, 2)


def test_rivals_are_never_broadcast(spark, tmp_path, capsys):
    # Few columns of a compressed table look small, however many campaigns it holds.
    day = F.date_add(F.lit(dt.date(2015, 1, 1)), (F.col("id") % 50).cast("int"))
    spark.range(2000).select("id", F.lit("c").alias("true_category"), day.alias("start_date"), F.date_add(day, 30).alias("end_date")).write.parquet(f"{tmp_path}/t")
    capsys.readouterr()
    rivals(spark.read.parquet(f"{tmp_path}/t")).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") >= 2


def test_rivals_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    rows = [(1, "x", 0, 9), (2, "x", 9, 11), (3, "x", 9, 19), (4, "y", 5, 6)]
    rows += [(i, rng.choice("zzw"), a := rng.randint(0, 60), a + rng.randint(1, 25)) for i in range(5, 120)] + [(200, "z", 3, 9), (201, "z", 3, 9)]
    table = spark.createDataFrame([(i, c, DAY + dt.timedelta(a), DAY + dt.timedelta(b)) for i, c, a, b in rows],
                                  "id bigint, true_category string, start_date date, end_date date")
    got = {r.id: tuple(r)[1:] for r in rivals(table).collect()}
    assert got[1] == (2, pytest.approx(0.2), 2) and got[2] == (2, pytest.approx(4 / 3), 2) and got[4] == (0, 0.0, 0)
    for i, c, a, b in rows:
        others = [(x, y) for j, d, x, y in rows if j != i and d == c and x <= b and y >= a]
        daily = [sum(x <= day <= y for x, y in others) for day in range(a, b + 1)]
        assert got[i] == (len(others), pytest.approx(sum(daily) / len(daily)), max(daily))


def plain_history(exported, seen):
    """Moment by moment, as the values change."""
    moments = sorted({o[1] for o in seen if o[1] != T0} | {T0})
    out = []
    for now in moments:
        values = list(exported) if now >= T0 else [None] * 3
        for k, field in enumerate((4, 5, 6)):
            some = [o for o in seen if o[1] <= now and (o[1] > T0 or now < T0) and o[field] is not None]
            if some:
                values[k] = max(some, key=lambda o: (o[1], o[2], o[5] is not None, o[5] or 0, o[6] is not None, o[6] or 0))[field]
        if not out or out[-1][1] != values:
            out.append((now, values))
    return [(a, b, *v) for (a, v), b in zip(out, [m for m, _ in out[1:]] + [None])]
