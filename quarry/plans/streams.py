"""Stream jobs over ``socket_lines`` and ``kafka_records``, replayed from the stored tables.

Each job takes its table in two deliveries, with a restart between them, runs its streaming query
until the input is drained (``availableNow``), and returns the merged outputs.  Pointing the same functions in :mod:`quarry.streaming.batches`
at :func:`quarry.sources.streams.read_socket` or :func:`~quarry.sources.streams.read_kafka`
with a processing-time trigger runs them live.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.session import output_dir, table
from quarry.sources.streams import kafka_shaped, read_kafka, read_socket, replay_table
from quarry.streaming import batches, telemetry

DRAIN = {"availableNow": True}


def _replay(spark: SparkSession, tables_dir: str, name: str, time: str, start: Callable[[DataFrame], StreamingQuery],
            deliveries: int = 2) -> None:
    """Deliver a stored table to a stream job in order of time, and run the job after each delivery.

    The job stops when it has taken in what has arrived.  Each later start is a restart, which
    resumes from the checkpoint.  Rows without a time come first."""
    rows = table(spark, tables_dir, name)
    at = F.unix_micros(F.col(time).cast("timestamp"))
    span = rows.agg(F.coalesce(F.min(at), F.lit(0)).alias("first"), F.coalesce(F.max(at), F.lit(0)).alias("last")).first()
    delivery = F.coalesce(F.floor((at - span["first"]) * deliveries / (span["last"] - span["first"] + 1)), F.lit(0))
    arrived = output_dir(spark, f"{name}_arrived")
    for i in range(deliveries):
        rows.where(delivery == i).write.mode("append").parquet(arrived)
        query = start(replay_table(spark, arrived))
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def socket_batch_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per 10-second batch of the line stream, starting over in every batch."""
    base = output_dir(spark, "socket_word_count")
    _replay(spark, tables_dir, "socket_lines", "received_at",
            lambda lines: batches.run_batch_word_count(lines, f"{base}/out", f"{base}/checkpoint", DRAIN))
    outputs = spark.read.schema("batch_start timestamp, words array<struct<word:string,count:long>>").parquet(f"{base}/out")
    return batches.merge_window_counts(outputs)


def socket_batch_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ten lines (by seq) of every 10-second batch of the line stream."""
    base = output_dir(spark, "socket_preview")
    _replay(spark, tables_dir, "socket_lines", "received_at",
            lambda lines: batches.run_batch_preview(lines, f"{base}/out", f"{base}/checkpoint", DRAIN, n))
    return batches.first_lines(spark.read.parquet(f"{base}/out").withColumn(
        "received_at", F.col("batch_start")), n).select("batch_start", "seq", "value")


def kafka_key_value_print(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of both topics as its key followed by its value."""
    base = output_dir(spark, "kafka_print")
    _replay(spark, tables_dir, "kafka_records", "timestamp",
            lambda records: batches.run_key_value_print(kafka_shaped(records), f"{base}/out", f"{base}/checkpoint", DRAIN))
    return spark.read.parquet(f"{base}/out").select("topic", "partition", "offset", "line")


def kafka_chatter_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word counts over the chatter topic's text records, kept across batches and restarts."""
    base = output_dir(spark, "kafka_chatter")
    _replay(spark, tables_dir, "kafka_records", "timestamp",
            lambda records: batches.run_running_word_count(kafka_shaped(records), f"{base}/out", f"{base}/checkpoint", DRAIN))
    return batches.latest_counts(spark.read.parquet(f"{base}/out"))


def kafka_records_to_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every record once in a table folder, by a job that stops after part of the stream and is
    started again."""
    base = output_dir(spark, "kafka_landing")
    _replay(spark, tables_dir, "kafka_records", "timestamp",
            lambda records: batches.run_landing(kafka_shaped(records), f"{base}/out", f"{base}/checkpoint", DRAIN))
    return spark.read.parquet(f"{base}/out")


def chatter_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's chatter messages in sessions that end after 30 minutes of silence, late ones included."""
    base = output_dir(spark, "chatter_sessions")
    _replay(spark, tables_dir, "kafka_records", "timestamp",
            lambda records: batches.run_message_landing(kafka_shaped(records), f"{base}/out", f"{base}/checkpoint", DRAIN))
    return batches.user_sessions(spark.read.parquet(f"{base}/out"))


def telemetry_hourly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, temperatures and faults of every device and hour, late records included and retries once."""
    base = output_dir(spark, "telemetry_report")
    _replay(spark, tables_dir, "kafka_records", "timestamp",
            lambda records: telemetry.run_hourly_report(kafka_shaped(records), f"{base}/out", f"{base}/checkpoint", DRAIN))
    return telemetry.hourly_report(spark.read.schema(telemetry.HOURS).parquet(f"{base}/out/hours"))


def approx_distinct_keys_per_topic(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null keys (byte-wise) per topic."""
    return (table(spark, tables_dir, "kafka_records").groupBy("topic")
            .agg(F.approx_count_distinct("key", rsd).cast("double").alias("distinct_keys")))


def live_socket_word_count(spark: SparkSession, host: str, port: int, out: str, checkpoint: str):
    """Per-batch word counts of a live socket stream, a batch every 10 seconds; returns the
    running query (stop it with ``query.stop()``)."""
    return batches.run_batch_word_count(read_socket(spark, host, port), out, checkpoint,
                                        {"processingTime": "10 seconds"})


def live_socket_preview(spark: SparkSession, host: str, port: int, out: str, checkpoint: str, n: int = 10):
    """The first lines of every 10-second batch of a live socket stream, by arrival time; returns the
    running query."""
    return batches.run_batch_preview(read_socket(spark, host, port), out, checkpoint,
                                     {"processingTime": "10 seconds"}, n, "received_at")


def live_kafka_key_value_print(spark: SparkSession, bootstrap_servers: str, out: str, checkpoint: str,
                               topics: tuple = ("telemetry", "chatter")):
    """Key-then-value lines of both topics from the earliest offset, a batch every second;
    returns the running query."""
    return batches.run_key_value_print(read_kafka(spark, bootstrap_servers, list(topics)), out, checkpoint,
                                       {"processingTime": "1 second"})


_TOKENS = ("(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
           "ELSE string_split(rtrim(value, ' '), ' ') END)")

SOCKET_BATCH_WORD_COUNT_SQL = f"""
SELECT to_timestamp(CAST(floor(epoch(received_at) / 10) * 10 AS BIGINT)) AS batch_start, word, count(*) AS count
FROM (SELECT received_at, unnest({_TOKENS}) AS word FROM socket_lines)
GROUP BY 1, 2
"""

SOCKET_BATCH_PREVIEW_SQL = """
SELECT batch_start, seq, value FROM (
  SELECT to_timestamp(CAST(floor(epoch(received_at) / 10) * 10 AS BIGINT)) AS batch_start, seq, value,
         row_number() OVER (PARTITION BY floor(epoch(received_at) / 10) ORDER BY seq) AS rn
  FROM socket_lines)
WHERE rn <= 10
"""

CHATTER_USER_SESSIONS_SQL = """
WITH messages AS (SELECT DISTINCT decode(key) AS "user", value, timestamp AS t
                  FROM kafka_records WHERE topic = 'chatter' AND key IS NOT NULL),
gaps AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY "user" ORDER BY t) > INTERVAL 30 MINUTE, false) AS opens FROM messages),
numbered AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY "user" ORDER BY t) AS session FROM gaps)
SELECT "user", min(t) AS session_start, max(t) AS session_end, count(*) AS messages
FROM numbered GROUP BY "user", session
"""

TELEMETRY_HOURLY_REPORT_SQL = """
WITH records AS (SELECT DISTINCT key, value, timestamp, try_cast(decode(value) AS JSON) AS j FROM kafka_records
                 WHERE topic = 'telemetry' AND json_valid(decode(value))),
good AS (SELECT timestamp AS t, j->>'device' AS device, try_cast(j->>'temp' AS DOUBLE) AS temp, lower(j->>'status') = 'fault' AS fault
         FROM records WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.device') = 'VARCHAR'
           AND coalesce(json_type(j, '$.temp'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'))
SELECT device, to_timestamp(CAST(floor(epoch(t) / 3600) * 3600 AS BIGINT)) AS hour_start, count(*) AS readings,
       avg(temp) AS mean_temp, max(temp) AS max_temp, count_if(fault) AS faults
FROM good GROUP BY 1, 2
"""
