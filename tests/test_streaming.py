import datetime
import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq

from quarry.functions.pytext import split_tokens
from quarry.plans import streams
from quarry.session import shared_dir
from quarry.sources.streams import kafka_options, kafka_shaped, replay_table, socket_options
from quarry.streaming import batches

DRAIN = {"availableNow": True}
T0 = datetime.datetime(2026, 3, 2, 0, 0, 0)


def stage(spark, folder, name, rows, schema):
    """Write one Parquet file into the watched folder, as an upstream writer would."""
    table = pa.Table.from_pandas(spark.createDataFrame(rows, schema).toPandas(), preserve_index=False)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"), coerce_timestamps="us",
                   allow_truncated_timestamps=True)


def socket_rows(start, n):
    # Made-up arriving lines: four per second, every fifth repeated, some blank.
    out = []
    for i in range(start, start + n):
        v = "" if i % 11 == 0 else f"w{i % 4} w{i % 3}  x" if i % 5 else "  "
        out.append((i, T0 + datetime.timedelta(seconds=i * 0.25), v))
    return out


SOCKET_SCHEMA = "seq long, received_at timestamp, value string"


def expected_counts(rows):
    exp = {}
    for _, ts, v in rows:
        start = ts.replace(microsecond=0) - datetime.timedelta(seconds=ts.second % 10)
        for t in split_tokens(v):
            exp[(start, t)] = exp.get((start, t), 0) + 1
    return exp


def test_batch_word_count_resets_and_resumes(spark, scratch):
    src, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    os.makedirs(src)
    first = socket_rows(0, 130)
    stage(spark, src, "part1", first[:70], SOCKET_SCHEMA)
    stage(spark, src, "part2", first[70:], SOCKET_SCHEMA)
    q = batches.run_batch_word_count(replay_table(spark, src, max_files_per_trigger=1), out, ck, DRAIN)
    q.awaitTermination()
    assert len(os.listdir(out)) >= 2
    later = socket_rows(130, 60)
    stage(spark, src, "part3", later, SOCKET_SCHEMA)
    q = batches.run_batch_word_count(replay_table(spark, src, max_files_per_trigger=1), out, ck, DRAIN)
    q.awaitTermination()
    merged = batches.merge_window_counts(spark.read.parquet(out)).collect()
    got = {(r.batch_start, r.word): r["count"] for r in merged}
    assert got == expected_counts(first + later)


def test_preview_keeps_first_ten_per_window(spark, scratch):
    rows = socket_rows(0, 200)
    df = spark.createDataFrame(rows, SOCKET_SCHEMA)
    got = batches.first_lines(df, 10).collect()
    exp = {}
    for seq, ts, _ in rows:
        key = ts.replace(microsecond=0) - datetime.timedelta(seconds=ts.second % 10)
        exp.setdefault(key, []).append(seq)
    want = sorted(s for seqs in exp.values() for s in sorted(seqs)[:10])
    assert sorted(r.seq for r in got) == want


RECORD_SCHEMA = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
                 "timestamp_type int")


def records(start, n):
    # Made-up records: JSON telemetry, text chatter, null keys and values, one invalid UTF-8 value.
    out = []
    for i in range(start, start + n):
        topic = "chatter" if i % 2 else "telemetry"
        key = None if i % 7 == 0 else f"k-{i % 5}".encode()
        value = (b"\xff\xfe bad" if i == 9 else None if i % 13 == 0 else
                 (f"hello  world {i % 3}" if topic == "chatter" else '{"device":"d","seq":%d}' % i).encode())
        out.append((key, value, topic, i % 3, i, T0 + datetime.timedelta(seconds=i), 0))
    return out


def test_landing_survives_restart_without_repeats(spark, scratch):
    src, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    os.makedirs(src)
    stage(spark, src, "a", records(0, 40), RECORD_SCHEMA)
    batches.run_landing(kafka_shaped(replay_table(spark, src, 1)), out, ck, DRAIN).awaitTermination()
    stage(spark, src, "b", records(40, 30), RECORD_SCHEMA)
    batches.run_landing(kafka_shaped(replay_table(spark, src, 1)), out, ck, DRAIN).awaitTermination()
    batches.run_landing(kafka_shaped(replay_table(spark, src, 1)), out, ck, DRAIN).awaitTermination()
    got = spark.read.parquet(out).collect()
    assert sorted(r.offset for r in got) == list(range(70))
    bad = [r for r in got if r.offset == 9][0]
    assert "�" in bad.value


def test_running_counts_carry_over_restart(spark, scratch):
    src, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    os.makedirs(src)
    stage(spark, src, "a", records(0, 40), RECORD_SCHEMA)
    batches.run_running_word_count(kafka_shaped(replay_table(spark, src, 1)), out, ck, DRAIN).awaitTermination()
    stage(spark, src, "b", records(40, 40), RECORD_SCHEMA)
    batches.run_running_word_count(kafka_shaped(replay_table(spark, src, 1)), out, ck, DRAIN).awaitTermination()
    got = {r.word: r["count"] for r in batches.latest_counts(spark.read.parquet(out)).collect()}
    exp = {}
    for _, v, topic, *_ in records(0, 80):
        if topic == "chatter" and v is not None:
            for t in split_tokens(v.decode("utf-8", errors="replace")):
                exp[t] = exp.get(t, 0) + 1
    assert got == exp


def test_key_value_lines(spark):
    df = kafka_shaped(spark.createDataFrame(records(0, 15), RECORD_SCHEMA))
    got = {r.offset: r.line for r in batches.key_value_lines(df).collect()}
    assert got[0] == "nullnull" and got[13] == "k-3null"
    assert got[2] == 'k-2{"device":"d","seq":2}' and got[14] == "null{\"device\":\"d\",\"seq\":14}"


def test_connector_options():
    assert socket_options("h", 9999)["port"] == "9999"
    k = kafka_options("b:9092", ["telemetry", "chatter"])
    assert k["subscribe"] == "telemetry,chatter" and k["startingOffsets"] == "earliest"
    assert not any("commit" in key for key in k)


def test_preview_of_socket_columns(spark):
    rows = socket_rows(0, 100)
    df = spark.createDataFrame(rows, SOCKET_SCHEMA).select("value", "received_at")
    got = sorted(r.received_at for r in batches.first_lines(df, 3, "received_at").collect())
    assert got == sorted(rows[i + j][1] for i in range(0, 100, 40) for j in range(3))


def test_stored_tables_are_replayed_with_a_restart(spark, scratch):
    rows = socket_rows(0, 200)
    spark.createDataFrame(rows, SOCKET_SCHEMA).coalesce(1).write.parquet(f"{scratch}/socket_lines.parquet")
    spark.createDataFrame(records(0, 60), RECORD_SCHEMA).coalesce(1).write.parquet(f"{scratch}/kafka_records.parquet")
    folders = lambda job, pattern: set(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/quarry-out/{job}/*/{pattern}"))
    for job, name in ((streams.socket_batch_word_count, "socket_word_count"), (streams.kafka_records_to_folder, "kafka_landing"),
                      (streams.kafka_chatter_word_count, "kafka_chatter")):
        before = folders(name, "checkpoint/commits/[0-9]*")
        assert job(spark, scratch).count() > 0
        assert len(folders(name, "checkpoint/commits/[0-9]*") - before) >= 2
    starts = {start for start, _ in expected_counts(rows)}
    outputs = [[r.batch_start for r in spark.read.parquet(f).collect()] for f in folders("socket_word_count", "out/batch_id=*")]
    assert all(len(set(batch)) == len(batch) for batch in outputs) and starts <= {start for batch in outputs for start in batch}
