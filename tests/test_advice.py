"""Advice for the next auction round, against least squares in numpy."""

import os

import numpy as np
import pytest

from quarry.plans import auction

ROUNDS = "round_id long, site string, month string, quota int, bidders int, warning_price double, lowest_price double, cutoff_time string, cutoff_rank string"


def advice(rows):
    counted = {}
    for r in sorted(rows, key=lambda r: r["round_id"]):
        year, month = r["month"].split("年")
        counted[r["site"], int(year) * 12 + int(month) - 1] = r
    x = {k: [r[c] for c in ("quota", "bidders", "warning_price", "lowest_price")] for k, r in counted.items()}
    x = {k: v for k, v in x.items() if None not in v}
    pairs = [(v, counted[s, m + 1]["lowest_price"]) for (s, m), v in x.items() if counted.get((s, m + 1), {"lowest_price": None})["lowest_price"] is not None]
    w = np.linalg.lstsq(np.array([p for p, _ in pairs], float), np.array([y for _, y in pairs]), rcond=None)[0]
    out = {}
    for site in {s for s, _ in x}:
        last = max(m for s, m in x if s == site)
        times = [sum(int(t) * f for t, f in zip(r["cutoff_time"].split(":"), (3600, 60, 1))) for (s, _), r in counted.items() if s == site and r["cutoff_time"]]
        out[site] = f"{(last + 1) // 12}年{(last + 1) % 12 + 1}", w @ x[site, last], np.mean(times) if times else None
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_advice_equals_numpy(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    want = advice([r.asDict() for r in spark.read.parquet(f"{tables}/auction_rounds.parquet").collect()])
    found = {r.site: r for r in auction.auction_next_round_advice(spark, tables).collect()}
    assert set(found) == set(want) and len(want) > 0
    for site, (month, price, second) in want.items():
        r = found[site]
        assert r.month == month and np.isclose(r.price, price, rtol=1e-6) and (r.bid_second == second or np.isclose(r.bid_second, second))


def test_months_follow_each_other_through_the_years(spark):
    # Made-up rounds: December leads to January, a gap to nothing, and the later publication counts.
    rows = [(1, "s", "2024年12", 1, 1, 1.0, 10.0, "11:00:00", "第1"), (2, "s", "2025年1", 1, 1, 1.0, 20.0, None, "第1"), (3, "s", "2025年3", 1, 1, 1.0, 30.0, None, "x"),
            (4, "s", "2025年1", 1, 1, 1.0, 25.0, None, "第1"), (5, "s", "2025年13", 1, 1, 1.0, 40.0, None, "第1"), (6, "t", "2024年12", 1, 1, 1.0, 50.0, None, "第1")]
    found = auction.monthly_rounds(spark.createDataFrame(rows, ROUNDS)).collect()
    assert sorted((r.site, r.lowest_price, r.following) for r in found) == [("s", 10.0, 25.0), ("s", 25.0, None), ("s", 30.0, None), ("t", 50.0, None)]


def test_no_successive_months_give_no_price(spark, scratch):
    rows = [(1, "s", "2024年12", 1, 1, 1.0, 10.0, "11:00:10", "第1"), (2, "s", "2024年10", 1, 1, 1.0, 10.0, "25:00:00", "第1")]
    spark.createDataFrame(rows, ROUNDS).write.parquet(f"{scratch}/auction_rounds.parquet")
    assert [tuple(r) for r in auction.auction_next_round_advice(spark, scratch).collect()] == [("s", "2025年1", None, 39610.0)]
