"""XML feed files: which are well-formed, and the text of their bodies."""

from __future__ import annotations

from xml.parsers import expat

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.markup import body_elements, markup_text


def xml_error(document: str) -> str | None:
    """Why ``document`` is no well-formed XML 1.0 document, None if it is one.

    Its encoding declaration is ignored, and prefixes need no declared namespace.  Entities must be
    predefined or declared in the document itself; nothing outside it is read."""
    unknown = []
    parser = expat.ParserCreate("utf-8")
    parser.SkippedEntityHandler = lambda name, is_parameter: unknown.append(name)
    try:
        parser.Parse(document.encode(), True)
    except expat.ExpatError as error:
        return str(error)
    return f"undeclared entity: {unknown[0]}" if unknown else None


@F.pandas_udf(T.StringType())
def xml_errors(documents: pd.Series) -> pd.Series:
    return documents.map(xml_error)


def read_feeds(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path``: ``(path, reason, bodies)``.

    ``reason`` says why the file is malformed and is null for a well-formed one, whose ``bodies`` holds the
    plain text of its BODY elements (any case) in order.  A malformed file has no ``bodies``."""
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("markup"))
    checked = files.withColumn("reason", xml_errors("markup"))
    return checked.select("path", "reason", F.when(F.col("reason").isNull(), F.transform(body_elements("markup"), markup_text)).alias("bodies"))


def import_feeds(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    """Read feed files and write path and reason of the malformed ones to ``quarantine``."""
    feeds = read_feeds(spark, path)
    feeds.where("reason is not null").select("path", "reason").write.parquet(quarantine)
    return feeds
