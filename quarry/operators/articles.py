"""A table of articles from markup feeds that may break off or send an article again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.markup import attribute, first_element, markup_text, record_elements

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
DATE_PATTERN = r"^(\d{1,2})-([A-Za-z]{3})-(\d{4}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d(?:\.\d{1,6})?)$"


def feed_time(text: Column) -> Column:
    """A time such as '12-Feb-2025 20:13:47.00' in UTC; null if ``text`` is none."""
    part = lambda i: F.regexp_extract(text, DATE_PATTERN, i)
    month = F.array_position(F.array(*map(F.lit, MONTHS)), F.lower(part(2)))
    number = lambda i: part(i).try_cast("int")
    return F.try_make_timestamp(number(3), month.cast("int"), number(1), number(4), number(5), part(6).try_cast("decimal(8,6)"), F.lit("UTC"))


def find_articles(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the files' ARTICLE elements into ``(good, bad)``: ``(path, position, newid, element)``, and
    those whose NEWID is missing or no 64-bit integer, with the reason."""
    found = files.select("path", F.posexplode(record_elements("markup", "article")).alias("position", "element"))
    text = attribute("element", "newid")
    tagged = found.withColumn("newid", F.when(text.rlike(r"^\s*[+-]?\d+\s*$"), F.trim(text).try_cast("long"))).withColumn(
        "reason", F.when(text.isNull(), "no NEWID").when(F.col("newid").isNull(), "NEWID is no 64-bit integer"))
    return tagged.where("reason is null").drop("reason"), tagged.where("reason is not null").drop("newid")


def article_table(articles: DataFrame) -> DataFrame:
    """One row per NEWID: ``newid``, ``published``, ``title``, ``body`` and ``copies``.

    Of articles with equal NEWID, the last by path and then by position stands.  It is chosen by these
    small columns alone, so that the texts of copies are neither shuffled nor cleaned."""
    last = articles.groupBy("newid").agg(F.max(F.struct("path", "position")).alias("last"), F.count(F.lit(1)).alias("copies"))
    kept = articles.join(last.select("newid", "last.*", "copies"), ["newid", "path", "position"])
    clean = lambda name: markup_text(first_element("element", name))
    return kept.select("newid", feed_time(clean("date")).alias("published"), clean("title").alias("title"), clean("body").alias("body"), "copies")
