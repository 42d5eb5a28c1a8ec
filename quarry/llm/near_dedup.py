"""Near-duplicate groups by an inverted join over coordinates of MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import bit_filter, byte_table, mix, passes, saved, slices, word_hashes, words
from quarry.llm.components import connected_components
from quarry.session import table

LOWER = byte_table(lower=True)
COORDINATES = 32
FACTORS = mix(np.arange(1, COORDINATES + 1)) | np.uint64(1)
#: Documents of a group that are compared with each other, or with as many others, in one task.
BLOCK = 1024
#: For the filter that tells which documents' full sets are needed.
FILTER_BITS = 24


def least_matches(similarity: float, missed: float = 1e-6) -> int:
    """How many coordinates two sets of that similarity share at least, but for a share ``missed`` of such pairs."""
    tail, n = 0.0, 0
    while (tail := tail + comb(COORDINATES, n) * similarity ** n * (1 - similarity) ** (COORDINATES - n)) <= missed:
        n += 1
    return n


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``size`` words as sorted hashes; A-Z count as lower case.

    A text with fewer words has one shingle, of all of them; one without words has none."""
    ids, bounds, distinct = words(texts, LOWER)
    hashes = word_hashes(distinct)[ids]
    with np.errstate(over="ignore"):
        odd = mix(np.arange(1, size + 1)) | np.uint64(1)
        rows = max(0, len(hashes) - size + 1)
        runs = mix(sum((hashes[i:i + rows] * odd[i] for i in range(size)), np.zeros(rows, np.uint64)))
        whole = lambda a, b: mix((hashes[a:b] * odd[:b - a]).sum(keepdims=True) + np.uint64(b - a))
        return [np.unique(runs[a:b - size + 1]) if b - a >= size else whole(a, b) if b > a else runs[:0] for a, b in zip(bounds, bounds[1:], strict=False)]


def sign(docs: DataFrame, size: int) -> DataFrame:
    """Each document's number of shingles, a 128-bit digest of their set, and its MinHash signature."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch["text"], size)
            n = np.array([len(s) for s in sets])
            every, first = np.concatenate(sets), np.cumsum(n[n > 0]) - n[n > 0]
            signature, sums = np.zeros((len(sets), COORDINATES), np.uint64), np.zeros((2, len(sets)), np.uint64)
            with np.errstate(over="ignore"):
                if len(every):
                    for i, factor in enumerate(FACTORS):
                        signature[n > 0, i] = np.minimum.reduceat(every * factor, first)
                    sums[:, n > 0] = np.add.reduceat(every, first), np.add.reduceat(mix(every + np.uint64(1)), first)
            posts = pa.FixedSizeListArray.from_arrays(pa.array(signature.view(np.int64).ravel()), COORDINATES).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(n), *(pa.array(s.view(np.int64)) for s in sums), posts], ["id", "n", "d1", "d2", "posts"])

    return docs.mapInArrow(measure, "id long, n long, d1 long, d2 long, posts array<long>")


def collisions(lists: DataFrame, matches: int) -> DataFrame:
    """Pairs of documents in one list whose signatures agree in at least ``matches`` coordinates: ``a``, ``b``.

    ``lists`` has the columns ``list``, ``id`` and ``posts``.  Of documents that all agree, only enough
    pairs are given to connect them."""

    def compare(lists: np.ndarray, ids: np.ndarray, signatures: np.ndarray) -> pa.RecordBatch:
        root, found, rows, step = np.arange(len(ids)), [], np.arange(len(ids)), 0
        while len(rows):
            step += 1
            rows = rows[rows + step < len(ids)]
            rows = rows[lists[rows] == lists[rows + step]]
            apart = rows[root[rows] != root[rows + step]]
            alike = apart[(signatures[apart] == signatures[apart + step]).sum(axis=1) >= matches]
            found.append(np.stack([ids[alike], ids[alike + step]]))
            for i in alike:
                a, b = i, i + step
                while root[a] != a:
                    a = root[a]
                while root[b] != b:
                    b = root[b]
                root[max(a, b)] = min(a, b)
            while len(alike) and (root[root] != root).any():
                root = root[root]
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, COORDINATES), np.int64)]
        for batch in batches:
            own = batch["list"].to_numpy(), batch["id"].to_numpy(), batch["posts"].flatten().to_numpy().reshape(len(batch), -1)
            held = [np.concatenate(c) for c in zip(held, own, strict=True)] if len(batch) else held
            whole = np.searchsorted(held[0], held[0][-1:])[0] if len(held[0]) else 0
            yield compare(*(c[:whole] for c in held))
            held = [c[whole:] for c in held]
        yield compare(*held)

    return lists.select("list", "id", "posts").repartition("list").sortWithinPartitions("list").mapInArrow(run, "a long, b long")


def families(classes: DataFrame, matches: int) -> DataFrame:
    """Put documents together whose signatures share ``matches`` coordinates: ``node`` and ``root``.

    Documents are posted under each coordinate and value.  Posts that stand alone match nothing, and
    a document with fewer than ``matches`` others is skipped.  Two documents with enough matches
    share one of the rarest posts of each, all but ``matches - 1``; only in these lists are collisions
    counted.  A long list is compared in blocks, each two of them in one task."""
    posts = classes.select("id", F.posexplode("posts").alias("i", "value")).select("id", F.xxhash64("i", "value").alias("post"))
    shared = posts.groupBy("post").agg(F.count("*").alias("n")).where("n > 1")
    own = posts.join(shared, "post").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "post"))).alias("own")).where(F.size("own") >= matches)
    prefix = saved(own.select("id", F.explode(F.expr(f"slice(own, 1, size(own) - {matches - 1})")).alias("p")).select("id", "p.post"), "posts")
    blocks = prefix.groupBy("post").agg(F.count("*").alias("n")).where("n > 1").select("post", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = prefix.join(blocks, "post").select("id", "post", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    lists = dealt.select("id", F.xxhash64("post", F.least("block", "other"), F.greatest("block", "other")).alias("list"))
    return connected_components(saved(collisions(lists.join(classes, "id"), matches), "collisions"))


def overlaps(sets: list[np.ndarray], chunk: int = 4096) -> np.ndarray:
    """The number of common entries of each two sets, from products of their incidence matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(n > 1) - 1
    owner, column = owner[n[column] > 1], number[column[n[column] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, chunk):
        a, b = np.searchsorted(column, (start, start + chunk))
        part = np.zeros((len(sets), chunk), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        out += part @ part.T
    return out


def linked(sets: list[np.ndarray], signatures: np.ndarray, matches: int, percent: int) -> np.ndarray:
    """For each set the first one that it is connected to by links.

    Two sets are linked if they share at least ``matches`` coordinates and their similarity,
    taken from the full sets, is at least ``percent`` in a hundred."""
    count = np.zeros((len(sets), len(sets)), np.int8)
    for column in signatures.T:
        count += column[:, None] == column
    size, common = np.array([len(s) for s in sets], float), overlaps(sets)
    link = (count >= matches) & (100 * common >= percent * (size[:, None] + size - common))
    root = np.full(len(sets), -1)
    for i in range(len(sets)):
        if root[i] < 0:
            new = np.arange(len(sets)) == i
            while new.any():
                root[new] = i
                new = link[new].any(axis=0) & (root < 0)
    return root


def near_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Group documents whose sets of shingles are alike, directly or through others.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least ``percent``
    in a hundred.  Documents with equal sets count as one until the end.  Those that may be linked
    are brought together by their signatures, and links are confirmed on full sets, in blocks, so
    that a group of any size is spread over tasks.  A pair at the very limit is missed by its signatures
    with a chance of up to one in a million; pairs that are more alike are missed far less often.

    Returns ``key``, ``n_shingles``, ``component_id`` (the smallest key reachable) and ``kept`` (that
    is the row itself).  A text that is null or has no words is linked with nothing.  A row without
    a key isn't compared, and is kept."""
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    matches = least_matches(percent / 100)
    signed = saved(sign(docs, shingle_words), "signatures")
    digest = ["n", "d1", "d2"]
    classes = saved(signed.where("n > 0 and id is not null").groupBy(*digest).agg(F.min("id").alias("id"), F.any_value("posts").alias("posts")), "shingle-classes")
    near = saved(families(classes.select("id", "posts"), matches), "families")
    roots = near.select(F.col("root").alias("node"), "root").distinct()
    members = near.union(roots)
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(sizes, "root").select(F.col("node").alias("id"), "root", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"))

    wanted = bit_filter(members.select(F.xxhash64("node").alias("hash")), FILTER_BITS)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(iter([batch.filter(pa.array(passes(wanted, batch["hash"].to_numpy())))]), "text"):
                sets = [s.tobytes() for s in shingle_sets(part["text"], shingle_words)]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(sets, pa.binary())], ["id", "shingles"])

    def confirm(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in group["shingles"]]
        posts = group["posts"].combine_chunks().flatten().to_numpy().reshape(len(sets), -1)
        ids = group["id"].to_numpy()
        return pa.table({"a": ids, "b": ids[linked(sets, posts, matches, percent)]})

    sets = docs.where("id is not null").withColumn("hash", F.xxhash64("id")).mapInArrow(gather, "id long, shingles binary")
    full = sets.join(placed.join(classes.select("id", "posts"), "id").hint("merge"), "id")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = full.withColumn("other", other).select("id", "root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "posts", "shingles")
    links = dealt.groupBy("root", "i", "j").applyInArrow(confirm, "a long, b long")
    components = connected_components(links).withColumnRenamed("node", "first")
    answers = classes.select(*digest, F.col("id").alias("first")).join(components, "first", "left").select(*digest, F.coalesce("root", "first").alias("component"))
    found = signed.select("id", *digest).join(saved(answers, "components"), digest, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85 in a hundred of their three-word shingles."""
    return near_groups(table(spark, tables, "documents"), shingle_words=3, percent=85)
