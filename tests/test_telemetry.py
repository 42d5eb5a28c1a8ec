"""The hourly report of device readings: what counts as a reading, retries, lateness and restarts."""

import datetime
import os
import random

import pytest

from quarry.sources.streams import replay_table
from quarry.streaming import telemetry

RECORDS = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
T0 = datetime.datetime(2026, 3, 2)
# Made-up record values, good and broken ones.
GOOD = {b'{"device":"a","temp":21.5,"status":"FAULT"}': ("a", 21.5, True), b' {"device":"a","temp":null,"status":5} ': ("a", None, False),
        b'{"device":"A"}': ("A", None, False), b'{"device":"a","temp":-3,"more":[{"device":1}]}': ("a", -3.0, False), b'{"device":"","temp":1e2}': ("", 100.0, False)}
BAD = [None, b"", b"{}", b'{"device":"a","temp":"21"}', b'{"device":5}', b'{"device":"a"} x', b'{"device":"a"}{"b":1}', b'{"device":"a"},{}', b'[{"device":"a"}]',
       b'{"device":"a","temp":tru', b'{"device":"\xff"}', b'{"device":"a","temp":true}', b'{"device":"a"}] [{"device":"a"}', b'"a"', b"null"]


def row(value, i, seconds=0, key=b"k"):
    return key, value, "telemetry", i % 3, i, T0 + datetime.timedelta(seconds=seconds)


def test_only_complete_readings_count(spark):
    values = [*GOOD, *BAD]
    found = telemetry.parse_readings(spark.createDataFrame([row(v, i) for i, v in enumerate(values)], RECORDS)).collect()
    assert {bytes(r.value): (r.device, r.temp, r.fault) for r in found if r.reason is None} == GOOD
    assert sorted(r.offset for r in found if r.reason) == list(range(len(GOOD), len(values)))


@pytest.mark.parametrize("seed", [1, 2])
def test_report_is_the_same_in_any_order_and_after_restarts(spark, scratch, seed):
    rng = random.Random(5)
    rows = [row(v, i, s, k) for i, (v, s, k) in enumerate((v, s, k) for v in [*GOOD, *BAD] for s in (0, 1800, 3600, 90_000) for k in (b"k", b"", None))]
    again = [(*r[:3], 7, 1000 + i, r[5]) for i, r in enumerate(rng.sample(rows, 80))]
    arrived, rows = [*rows, *again, (b"k", next(iter(GOOD)), "chatter", 0, 0, T0)], rows
    random.Random(seed).shuffle(arrived)
    src = os.path.join(scratch, "in")
    for part in (arrived[:100], arrived[100:220], arrived[220:]):
        spark.createDataFrame(part, RECORDS).repartition(2).write.mode("append").parquet(src)
        telemetry.run_hourly_report(replay_table(spark, src, 1), f"{scratch}/out", f"{scratch}/ck", {"availableNow": True}).awaitTermination()
    want = {}
    for _, value, *_, at in rows:
        if value in GOOD:
            device, temp, fault = GOOD[value]
            want.setdefault((device, at.replace(minute=0)), []).append((temp, fault))
    found = {(r.device, r.hour_start): tuple(r)[2:] for r in telemetry.hourly_report(spark.read.schema(telemetry.HOURS).parquet(f"{scratch}/out/hours")).collect()}
    temps = {k: [t for t, _ in v if t is not None] for k, v in want.items()}
    assert found == {k: (len(v), sum(temps[k]) / len(temps[k]) if temps[k] else None, max(temps[k], default=None), sum(f for _, f in v)) for k, v in want.items()}
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == len(BAD) * 12
