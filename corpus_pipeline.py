"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns what it keeps, which is written and read again
as the next one's documents.  All but the last return the columns of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import saved
from quarry.llm.exact_dedup import add_to_index, new_index, text_digest
from quarry.llm.language_id import UNKNOWN, fit_profiles, identify, with_letters
from quarry.llm.mixing import mix, word_count
from quarry.llm.near_dedup import near_groups
from quarry.llm.packing import pack, read_vocabulary
from quarry.session import table


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents that ``dropped`` doesn't name."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents whose language can't be told: those without a letter.

    If no document says its language, none can be learned, and all with a letter stay."""
    profiles = fit_profiles(docs)
    if not profiles.languages:
        return with_letters(docs)
    return identify(docs, profiles).where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the last of the documents that have the same text, and one of rows that repeat it."""
    found = add_to_index(docs, new_index(spark)).groupBy(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
    settled = found.agg(F.bool_and("kept").alias("_kept"), F.count("*").alias("_rows")).where("not _kept or _rows > 1")
    settled = saved(settled, "settled-copies")
    same = docs.doc_id.eqNullSafe(settled._id) & (text_digest(docs.text) == settled._digest)
    repeated = docs.join(settled.where("_kept"), same, "left_semi")
    return docs.join(settled, same, "left_anti").union(repeated.dropDuplicates(["doc_id", "text"]))


def near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares most five-word shingles.

    Rows that are equal in ``doc_id`` count as one document; those without one stay."""
    return without(docs, near_groups(docs).where("not kept"))


def source_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take documents as often as the sources' weights ask for: a row for each time.

    Rows that are equal in ``doc_id`` are taken equally often.  Texts without words count for nothing:
    they stay if all documents of their source do."""
    mixed = mix(docs, word_count(F.col("text")), F.array("source"), (5, 2, 1)).where("repeats > 0")
    times = mixed.groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("repeats").cast("int").alias("times"))
    rows = docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("row")).join(times, F.col("id").eqNullSafe(F.col("taken_id")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Say where each piece of each document goes in sequences of at most 2048 ids.

    A null or empty text is packed as the id that ends every document."""
    return pack(docs, read_vocabulary())


STAGES = [
    ("language", known_language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Take the documents of a folder of tables through all stages."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), f"stage-{name.replace(' ', '-')}")
    return docs
