"""The tree of conversation prefixes: which openings are shared, and what sharing them saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.batches import mix, saved, schema_with

SALTS = mix(np.arange(1, 4))
#: The sketch has at most three rows of 2^27 counters; what is sent to tasks is a bit of each, 48 MB.
MOST_BITS = 27
#: Counters are added up in blocks of this many.
BLOCK = 1 << 16
#: Entries that a task gathers before it hands them on.
GATHERED = 1 << 22
SCHEMA = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ends_sha256 string")
EMPTY = hashlib.sha256().hexdigest()
#: Conversation ids are joined into texts in ranges of 2^16.
ID_BITS = 16


def turn_prefixes(turns: DataFrame, key: str, order: str, role: str, text: str) -> DataFrame:
    """One small row per turn that stands for the conversation up to it.

    ``p`` and ``q`` are a 128-bit digest of all turns up to this one, ``up_p`` and ``up_q`` that of
    the turns before; ``chars`` is the length of its text and ``last`` says whether none follows."""
    part = lambda c: F.coalesce(F.col(c), F.lit(""))
    said = F.sha2(F.concat(F.length(part(role)).cast("string"), F.lit(":"), part(role), part(text)), 256)
    rows = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("c"), F.col(order).alias("turn"), said.alias("said"), F.length(part(text)).cast("long").alias("chars"))
    w = Window.partitionBy("c").orderBy(F.col("turn").asc_nulls_first(), "said")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("*", F.row_number().over(w).alias("d"), F.lead(F.lit(1)).over(w).isNull().alias("last"))
    rows = rows.select("*", F.xxhash64("d", "said").alias("own_p"), F.xxhash64("said", "d").alias("own_q"))
    rows = rows.select("*", F.bit_xor("own_p").over(upto).alias("p"), F.bit_xor("own_q").over(upto).alias("q"))
    return rows.select("c", "d", "p", "q", F.col("p").bitwiseXOR(F.col("own_p")).alias("up_p"), F.col("q").bitwiseXOR(F.col("own_q")).alias("up_q"), "chars", "last")


def places(digests: np.ndarray, bits: int) -> list[np.ndarray]:
    """Each digest's counter in every row of the sketch; rows follow each other."""
    mask = np.uint64((1 << bits) - 1)
    return [(mix(digests.view(np.uint64) ^ salt) & mask) + np.uint64(row << bits) for row, salt in enumerate(SALTS)]


def repeated_counters(prefixes: DataFrame, bits: int) -> np.ndarray:
    """A count-min sketch of all prefixes, as one bit per counter: whether it counted more than one.

    Tasks send the counters they met, two bytes for each, and blocks of counters are added up apart."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held += places(batch["p"].to_numpy(), bits)
            n += 3 * len(batch)
            if n >= GATHERED:
                yield packed(np.concatenate(held))
                held, n = [], 0
        if held:
            yield packed(np.concatenate(held))

    def packed(met: np.ndarray) -> pa.RecordBatch:
        met, times = np.unique(met, return_counts=True)
        met = np.repeat(met, np.minimum(times, 2))
        blocks, starts = np.unique(met // BLOCK, return_index=True)
        low = np.split((met % BLOCK).astype("<u2"), starts[1:])
        return pa.RecordBatch.from_arrays([pa.array(blocks.view(np.int64)), pa.array([x.tobytes() for x in low])], ["block", "met"])

    def add_up(group: pa.Table) -> pa.Table:
        counts = np.zeros(BLOCK, np.int64)
        for met in group["met"]:
            counts += np.bincount(np.frombuffer(met.as_buffer(), "<u2"), minlength=BLOCK)
        return pa.table({"block": group["block"][:1], "bits": [np.packbits(counts > 1, bitorder="little").tobytes()]})

    out = np.zeros((len(SALTS) << bits) // 64, np.uint64)
    found = prefixes.select("p").mapInArrow(gather, "block long, met binary").groupBy("block").applyInArrow(add_up, "block long, bits binary").toArrow()
    for block, more in zip(found["block"].to_pylist(), found["bits"].to_pylist(), strict=True):
        out[block * BLOCK // 64:(block + 1) * BLOCK // 64] = np.frombuffer(more, "<u8")
    return out


def screened(prefixes: DataFrame, bits: int) -> DataFrame:
    """Add ``alone`` and ``up_alone``: whether the sketch proves that no other conversation starts
    with these turns, or with those before the last one.  An estimate is never too low, so one
    conversation is proof; what follows a prefix of one conversation belongs to it alone too."""
    more = repeated_counters(prefixes, bits)

    def single(digests: np.ndarray) -> np.ndarray:
        at = places(digests, bits)
        return ~np.logical_and.reduce([(more[a >> np.uint64(6)] >> (a & np.uint64(63))) & np.uint64(1) == 1 for a in at])

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            up = single(batch["up_p"].to_numpy()) & (batch["d"].to_numpy() > 1)
            yield batch.append_column("alone", pa.array(single(batch["p"].to_numpy()) | up)).append_column("up_alone", pa.array(up))

    return prefixes.mapInArrow(screen, schema_with(prefixes, "alone boolean, up_alone boolean"))


def id_digests(ended: DataFrame) -> DataFrame:
    """SHA-256 of the ids ``c`` of each prefix ``p``, ``q``, in ascending order and joined by commas.

    Ids are sorted and joined in bounded ranges; only the last step, which takes bytes in order by
    definition, reads a prefix's texts one after the other."""
    texts = ended.groupBy("p", "q", F.shiftright("c", ID_BITS).alias("range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("c")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        row = lambda: pa.RecordBatch.from_pylist([{"p": node[0], "q": node[1], "ends_sha256": state.hexdigest()}])
        for batch in batches:
            for p, q, ids in zip(batch["p"].to_pylist(), batch["q"].to_pylist(), batch["ids"], strict=True):
                if (p, q) == node:
                    state.update(b",")
                else:
                    if node:
                        yield row()
                    node, state = (p, q), hashlib.sha256()
                state.update(ids.as_buffer())
        if node:
            yield row()

    return texts.repartition("p", "q").sortWithinPartitions("p", "q", "range").select("p", "q", "ids").mapInArrow(digest, "p long, q long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", order: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """The tree of all conversations: one row per distinct sequence of first turns.

    Turns are equal if role and text are; null counts as empty.  Turns are taken by ``order``, null
    first, equal ones by a digest of what was said.  ``conversations`` may list all ids in its column
    ``key``, so that those without turns count for the root too; rows without an id are left out.

    Returns ``conv_id`` (the smallest conversation that starts so, standing for the sequence),
    ``depth`` (its turns; the root has none), ``parent_conv_id`` (null for the root), ``n_convs``
    (conversations that start so), ``n_children``, ``n_leaves`` (childless sequences from here on),
    ``saved_tokens`` (characters not processed again if each sequence from here on is processed
    once) and ``ends_sha256`` (digest of the ids that end here, ascending, joined by commas).  No
    conversations give no rows.

    A count-min sketch of all prefixes proves most of them to be of one conversation; their rows come
    from what is known about it.  Only prefixes that may be shared are shuffled and grouped."""
    spark = turns.sparkSession
    prefixes = saved(turn_prefixes(turns, key, order, role, text), "prefixes")
    n = prefixes.count()
    bits = min(MOST_BITS, max(16, (8 * n).bit_length()))
    rows = saved(screened(prefixes, bits), "screened-prefixes")
    alone, rest = rows.where("alone"), rows.where("not alone")
    node, up = ["p", "q"], ["up_p", "up_q"]
    nodes = saved(rest.groupBy(*node).agg(
        F.count("*").alias("n_convs"), F.min("c").alias("conv_id"), F.any_value("d").alias("depth"), F.any_value("up_p").alias("up_p"),
        F.any_value("up_q").alias("up_q"), F.any_value("chars").alias("chars"), F.count_if("last").alias("n_ends")), "shared-prefixes")

    # Each sequence's own saving, and each leaf, is booked on the smallest conversation that has it.
    # A sequence's total is then the sum over its conversations of what is booked at its depth or deeper.
    none = F.lit(None).cast("long")
    booked = nodes.select(F.col("conv_id").alias("c"), F.col("depth").alias("d"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saving"),
                          (F.col("n_convs") == F.col("n_ends")).cast("long").alias("leaf")).where("saving > 0 or leaf > 0")
    booked = saved(booked.union(alone.where("last").select("c", "d", F.lit(0).cast("long"), F.lit(1).cast("long"))), "booked")
    deeper = Window.partitionBy("c").orderBy(F.col("d").desc())
    zero = F.lit(0).cast("long")
    both = rest.select("c", "d", *node, zero.alias("saving"), zero.alias("leaf")).union(booked.select("c", "d", none, none, "saving", "leaf"))
    totals = both.select(*node, F.sum("saving").over(deeper).alias("saving"), F.sum("leaf").over(deeper).alias("leaf")).where("p is not null").groupBy(*node).agg(
        F.sum("saving").alias("saved_tokens"), F.sum("leaf").alias("n_leaves"))

    ids = prefixes.where("d = 1").select("c")
    silent = ids.limit(0)
    if conversations is not None:
        silent = saved(conversations.select(F.col(key).cast("long").alias("c")).where("c is not null").distinct().join(ids, "c", "left_anti"), "silent")
    heads = nodes.select(*up, F.col("depth").alias("d")).union(alone.where("not up_alone").select(*up, "d"))
    children = heads.where("d > 1").groupBy(*up).agg(F.count("*").alias("n_children"))
    ends = id_digests(rest.where("last").select(*node, "c").union(silent.select(zero, zero, "c")))
    ends = saved(ends, "ends")

    everyone = ids.union(silent).agg(F.count("*").alias("n"), F.min("c").alias("c")).first()
    if not everyone.n:
        return spark.createDataFrame([], SCHEMA)
    total = booked.agg(F.sum("saving").alias("saving"), F.sum("leaf").alias("leaf")).first()
    here = ends.where("p = 0 and q = 0").first()
    root = (everyone.c, 0, None, everyone.n, heads.where("d = 1").count(), total.leaf or 1, total.saving or 0, here and here.ends_sha256)

    above = nodes.select(F.col("p").alias("up_p"), F.col("q").alias("up_q"), F.col("conv_id").alias("above"))

    def placed(df: DataFrame) -> DataFrame:
        """Add ``parent_conv_id``; a parent that isn't among the shared ones is of the same conversation."""
        found = df.where("depth > 1").join(above, up, "left").withColumn("parent_conv_id", F.coalesce("above", "conv_id")).drop("above")
        return found.unionByName(df.where("depth = 1").withColumn("parent_conv_id", F.lit(everyone.c)))

    one, more = F.lit(1).cast("long"), F.when(F.col("last"), 0).otherwise(1).cast("long")
    single = alone.withColumnsRenamed({"c": "conv_id", "d": "depth"})
    single = placed(single.where("not up_alone")).unionByName(single.where("up_alone").withColumn("parent_conv_id", F.col("conv_id")))
    tails = single.select("conv_id", F.col("depth").cast("long"), "parent_conv_id", one, more, one, zero, F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)))
    shared = placed(nodes).join(children.toDF(*node, "n_children"), node, "left").join(totals, node, "left").join(ends, node, "left").select(
        "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", F.coalesce("n_children", zero), "n_leaves", "saved_tokens", "ends_sha256")
    return spark.createDataFrame([root], SCHEMA).union(shared).union(tails).fillna(EMPTY, "ends_sha256")
