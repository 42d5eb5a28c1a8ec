"""Micro-batch stream jobs.

Each job is a streaming query with a checkpoint, so a restart resumes after the last
committed batch.  Per-batch outputs are written by ``foreachBatch`` into a folder named by
the batch id with overwrite, so a retried batch replaces its own output and nothing else.
All writes happen in the executors that hold the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import tokenize
from quarry.sources.streams import utf8


def ten_second_batch(ts: str, seconds: int = 10) -> Column:
    """The arrival time rounded down to a multiple of ``seconds`` since the epoch (a time
    without zone is read in the session's zone)."""
    s = F.unix_seconds(F.col(ts).cast("timestamp"))
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def _batch_writer(out: str, build):
    def write(batch: DataFrame, batch_id: int) -> None:
        build(batch).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return write


def _start(stream: DataFrame, fn, checkpoint: str, trigger: dict, output_mode: str = "append") -> StreamingQuery:
    return (stream.writeStream.foreachBatch(fn).outputMode(output_mode)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def batch_word_counts(lines: DataFrame) -> DataFrame:
    """Word counts of one batch per 10-second arrival window: (batch_start, word, count)."""
    return (lines.select(ten_second_batch("received_at").alias("batch_start"),
                         F.explode(tokenize("value")).alias("word"))
            .groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count")))


def run_batch_word_count(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Counts that start over in every 10-second window, with one output for each: a record that holds the
    window's start and all its words with their counts, in the folder of the micro-batch that brought the lines."""

    def outputs(batch: DataFrame) -> DataFrame:
        return batch_word_counts(batch).groupBy("batch_start").agg(F.collect_list(F.struct("word", "count")).alias("words"))

    return _start(lines, _batch_writer(out, outputs), checkpoint, trigger or {"processingTime": "10 seconds"})


def merge_window_counts(outputs: DataFrame) -> DataFrame:
    """One row per window and word; a window split across two micro-batches is summed."""
    return outputs.select("batch_start", F.inline("words")).groupBy("batch_start", "word").agg(F.sum("count").cast("long").alias("count"))


def first_lines(lines: DataFrame, n: int = 10, order: str = "seq") -> DataFrame:
    """The first ``n`` lines of every 10-second window by ``order``, which is ``received_at`` for
    lines without a number.

    Spark keeps ``n`` lines of a window in each task before the shuffle, so a window that holds
    most of the batch is not sorted by one task."""
    keyed = lines.select(ten_second_batch("received_at").alias("batch_start"), order, "value")
    rank = F.row_number().over(Window.partitionBy("batch_start").orderBy(order))
    return keyed.withColumn("_q_r", rank).where(F.col("_q_r") <= n).drop("_q_r")


def run_batch_preview(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                      n: int = 10, order: str = "seq") -> StreamingQuery:
    """Keep the first ``n`` lines of each window in each batch (the merge keeps the first ``n`` overall)."""
    return _start(lines, _batch_writer(out, lambda b: first_lines(b, n, order)), checkpoint,
                  trigger or {"processingTime": "10 seconds"})


def key_value_lines(records: DataFrame) -> DataFrame:
    """Each record's decoded key then value, 'null' for a missing side, no separator."""
    line = F.concat(F.coalesce(utf8("key"), F.lit("null")), F.coalesce(utf8("value"), F.lit("null")))
    return records.select("topic", "partition", "offset", line.alias("line"))


def run_key_value_print(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Emit key-then-value lines of every batch from the tasks that hold it."""
    return _start(records, _batch_writer(out, key_value_lines), checkpoint, trigger or {"processingTime": "1 second"})


def chatter_words(records: DataFrame, topic: str = "chatter") -> DataFrame:
    """Tokens of the decoded, non-null values of one topic."""
    texts = records.where((F.col("topic") == topic) & F.col("value").isNotNull()).select(utf8("value").alias("text"))
    return texts.select(F.explode(tokenize("text")).alias("word"))


def run_running_word_count(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                           topic: str = "chatter") -> StreamingQuery:
    """Word counts kept across batches in the state store; each batch writes the words whose
    count changed, with the batch id."""
    counts = chatter_words(records, topic).groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{out}/batch_id={batch_id}")

    return (counts.writeStream.foreachBatch(write).outputMode("update").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def latest_counts(outputs: DataFrame) -> DataFrame:
    """The count of each word from the latest batch that changed it."""
    return outputs.groupBy("word").agg(F.max_by("count", "batch_id").cast("long").alias("count"))


def landed_records(records: DataFrame) -> DataFrame:
    """Record columns as landed: decoded key and value, null when null."""
    return records.select("topic", "partition", "offset", utf8("key").alias("key"), utf8("value").alias("value"),
                          "timestamp")


def run_landing(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land records in a Parquet table folder through the file sink: its commit log and the
    checkpoint make every record appear once, across stops and restarts."""
    return (landed_records(records).writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(**(trigger or {"processingTime": "1 second"})).start(out))


def run_message_landing(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                        topic: str = "chatter") -> StreamingQuery:
    """Land the sender, time and content digest of every message of one topic that has a key."""
    sent = records.where((F.col("topic") == topic) & F.col("key").isNotNull())
    messages = sent.select("key", F.sha2("value", 256).alias("digest"), F.col("timestamp").cast("timestamp").alias("timestamp"))
    return (messages.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(**(trigger or {"processingTime": "1 second"})).start(out))


def user_sessions(messages: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each user's messages in sessions that end after ``gap_seconds`` of silence.

    A message sent again (same key, digest and time) counts once; when it arrived doesn't matter.
    Messages within one slot of ``gap_seconds`` always share a session, so they are combined before
    a user's slots are put in order: a very busy user has one row for each slot."""
    gap = gap_seconds * 1_000_000
    at = F.unix_micros("timestamp")
    slots = messages.distinct().groupBy(utf8("key").alias("user"), (at - F.pmod(at, F.lit(gap))).alias("slot")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("n"))
    by_time = Window.partitionBy("user").orderBy("slot")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    marked = slots.withColumn("opens", F.coalesce(silence > gap, F.lit(False)).cast("int"))
    return marked.withColumn("session", F.sum("opens").over(by_time)).groupBy("user", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("messages")).drop("session")
