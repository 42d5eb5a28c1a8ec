"""Stream sources: a TCP socket, Kafka topics, and a Parquet table replayed as a stream.

The socket and Kafka readers build exactly the options a deployment needs; the Parquet
replay gives the same columns from a stored table, so the batch logic downstream is the
same whichever source feeds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KAFKA_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def socket_options(host: str = "localhost", port: int = 9999, include_timestamp: bool = True) -> dict:
    """Options of the socket source: one line per row, with its arrival time."""
    return {"host": host, "port": str(port), "includeTimestamp": str(include_timestamp).lower()}


def read_socket(spark: SparkSession, host: str = "localhost", port: int = 9999) -> DataFrame:
    """Lines from a TCP socket as ``(value, received_at)``."""
    raw = spark.readStream.format("socket").options(**socket_options(host, port)).load()
    return raw.select("value", F.col("timestamp").alias("received_at"))


def kafka_options(bootstrap_servers: str, topics: list[str], group_id_prefix: str = "quarry",
                  starting_offsets: str = "earliest") -> dict:
    """Options of the Kafka source: subscribe to ``topics`` from ``starting_offsets``.

    Progress lives in the query's checkpoint; Spark never commits offsets to the broker, so
    a new checkpoint folder replays from the earliest offset.
    """
    return {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": ",".join(topics),
            "startingOffsets": starting_offsets, "groupIdPrefix": group_id_prefix, "failOnDataLoss": "true"}


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: list[str], **kw) -> DataFrame:
    """Records of ``topics`` with the Kafka source's columns.  Needs the Kafka connector
    package on the classpath."""
    return spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topics, **kw)).load()


def replay_table(spark: SparkSession, path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """A Parquet table read as a stream, a limited number of files in each batch; new files are
    picked up as they land.

    ``path`` is a folder, or a single file, which is streamed as its folder filtered to that
    file name (the file source watches folders).
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def kafka_shaped(records: DataFrame) -> DataFrame:
    """Rename stored record columns to the Kafka source's (``timestamp_type`` -> ``timestampType``)."""
    if "timestamp_type" in records.columns:
        records = records.withColumnRenamed("timestamp_type", "timestampType")
    return records


def utf8(col: str) -> Column:
    """Decode bytes as UTF-8, each invalid sequence becoming U+FFFD; null stays null."""
    return F.make_valid_utf8(F.col(col).cast("string"))
