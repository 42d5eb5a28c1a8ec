"""Device readings from a record stream: producer retries dropped, late records counted, bad ones set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.streaming.batches import ten_second_batch

# Stands after the record while it is parsed, to tell one complete value from one with more behind it.
END = "end of record"
HOURS = "device string, hour_start timestamp, readings long, temp_sum double, temps long, max_temp double, faults long"


def parsed_json(text: Column) -> Column:
    """The one complete JSON value that ``text`` holds, as a variant in ``$[0]``, else null."""
    value = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END}"]')))
    return F.when(F.try_variant_get(value, "$[1]", "string") == END, value)


def parse_readings(records: DataFrame) -> DataFrame:
    """Add ``device``, ``temp``, ``fault`` and ``reason``, which says why a record is no reading, else null.

    A reading is one complete JSON object in UTF-8 whose device is a string and whose temperature is a
    number, null or missing."""
    text = F.col("value").cast("string")
    field = lambda name, kind: F.try_variant_get("_q_json", f"$[0].{name}", kind)
    kind = lambda name: F.schema_of_variant(field(name, "variant"))
    temp = F.coalesce(kind("temp"), F.lit("VOID"))
    number = temp.isin("VOID", "BIGINT", "DOUBLE", "FLOAT") | temp.startswith("DECIMAL")
    reason = (F.when(F.col("value").isNull(), "no value")
              .when(~F.is_valid_utf8(text), "not UTF-8")
              .when(F.col("_q_json").isNull(), "not one complete JSON value")
              .when(~F.coalesce(kind("device") == "STRING", F.lit(False)), "no device name")
              .when(~number, "the temperature is not a number"))
    return records.withColumn("_q_json", parsed_json(text)).select(
        *records.columns, field("device", "string").alias("device"), F.when(number, field("temp", "double")).alias("temp"),
        F.coalesce(F.lower(field("status", "string")) == "fault", F.lit(False)).alias("fault"), reason.alias("reason"))


def without_retries(records: DataFrame) -> DataFrame:
    """Each record once, whenever it is sent again: equal in key, value and time, null equal to null.

    On a stream the state keeps one digest of 128 bits for each record, for good, so that no record is
    ever too late."""
    parts = ["key", "value", "timestamp"]
    missing = F.concat(*[F.isnull(c).cast("string") for c in parts])
    marks = {f"_q_mark{i}": F.xxhash64(F.lit(i), missing, *parts) for i in (1, 2)}
    return records.withColumns(marks).dropDuplicates(list(marks)).drop(*marks)


def run_hourly_report(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                      topic: str = "telemetry") -> StreamingQuery:
    """Write, for each batch of new records, sums by device and hour under ``out/hours``, and records that
    are no readings with the reason under ``out/quarantine``.

    A batch that is repeated after a failure replaces its own output.  :func:`hourly_report` adds up the sums."""

    def write(batch: DataFrame, batch_id: int) -> None:
        readings = parse_readings(batch).persist()
        hours = readings.where("reason is null").groupBy("device", ten_second_batch("timestamp", 3600).alias("hour_start")).agg(
            F.count(F.lit(1)).alias("readings"), F.sum("temp").alias("temp_sum"), F.count("temp").alias("temps"),
            F.max("temp").alias("max_temp"), F.count_if("fault").alias("faults"))
        hours.write.mode("overwrite").parquet(f"{out}/hours/batch_id={batch_id}")
        bad = readings.where("reason is not null").drop("device", "temp", "fault")
        bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        readings.unpersist()

    new = without_retries(records.where(F.col("topic") == topic).select("topic", "partition", "offset", "key", "value", "timestamp"))
    return (new.writeStream.foreachBatch(write).outputMode("append").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def hourly_report(hours: DataFrame) -> DataFrame:
    """Add up the sums of all batches: readings, temperatures and faults by device and hour."""
    return hours.groupBy("device", "hour_start").agg(
        F.sum("readings").alias("readings"), F.try_divide(F.sum("temp_sum"), F.sum("temps")).alias("mean_temp"),
        F.max("max_temp").alias("max_temp"), F.sum("faults").alias("faults"))
