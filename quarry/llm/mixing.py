"""Mixing overlapping sources to target weights by min-cost flow."""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import saved
from quarry.operators.indexing import row_index
from quarry.session import table

#: Documents are ordered by a seeded hash of so many bits, and first cut by two levels of bins.
PLACE_BITS, BIN_BITS = 48, 12
#: So many documents of a group are then taken or left one by one in each turn.
TURN = 2000
#: Documents with more than one part in so many of their group's size are settled before all others.
LONG = 64


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Add ``target``: each source's share of the total size by weight, at most ``max_repeats`` times its own.

    ``sources`` has one row for each ``source``, with its ``size``.  They take the weights in turn, in
    the order of their code points, null last.  What a source can't take is shared again among the
    others, by weight, until nobody gets too much; each time, the driver sees three sums."""
    turn = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("n") % len(weights) + 1).cast("int"))
    weighed = saved(row_index(sources, [F.col("source").asc_nulls_last()], "n").withColumn("weight", turn).drop("n"), "source-weights")
    most, share, before = max_repeats * F.col("size"), 0.0, -1
    while True:
        full = most < F.lit(share) * F.col("weight")
        sums = weighed.agg(F.count_if(full).alias("full"), (F.sum("size") - F.sum(F.when(full, most).otherwise(0))).alias("left"), F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if sums["full"] == before or not sums.weight:
            return weighed.withColumn("target", F.least(most.cast("double"), F.lit(share) * F.col("weight"))).drop("weight")
        before, share = sums["full"], sums.left / sums.weight


def min_cost_flow(capacity: list[int], members: list[list[int]], quotas: list[int], max_repeats: int) -> list[int]:
    """How much to take of each group of documents so that the sources reach their quotas.

    Group i may go to the sources ``members[i]``.  Taking it once costs nothing, and each further
    time costs more than the one before, so that repetition spreads over all that can serve a
    quota.  Finds cheapest augmenting paths until none is left."""
    n, end = len(capacity), len(capacity) + len(quotas) + 1
    edges: list[list[int]] = []  # to, capacity left, cost; the reverse edge follows
    out: list[list[int]] = [[] for _ in range(end + 1)]

    def connect(a: int, b: int, room: int, cost: int) -> None:
        for x, edge in ((a, [b, room, cost]), (b, [a, 0, -cost])):
            out[x].append(len(edges))
            edges.append(edge)

    for i, size in enumerate(capacity):
        for again in range(max_repeats):
            connect(0, i + 1, size, again)
        for s in members[i]:
            connect(i + 1, n + 1 + s, max_repeats * size, 0)
    for s, quota in enumerate(quotas):
        connect(n + 1 + s, end, quota, 0)
    while True:
        cost, by, queue = {0: 0}, {}, deque([0])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                b, room, c = edges[e]
                if room and cost[a] + c < cost.get(b, 1 << 60):
                    cost[b], by[b] = cost[a] + c, e
                    queue.append(b)
        if end not in by:
            return [sum(edges[e + 1][1] for e in out[i + 1] if e % 2 == 0) for i in range(n)]
        path, at = [], end
        while at:
            path.append(by[at])
            at = edges[by[at] ^ 1][0]
        most = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= most
            edges[e ^ 1][1] += most


def of_groups(rows: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows to what is known of their group of sources."""
    return rows.join(groups.withColumnRenamed("sources", "_sources"), F.col("sources").eqNullSafe(F.col("_sources")), how).drop("_sources")


def nothing_taken() -> Column:
    """Where going through a group's documents begins."""
    return F.struct(F.col("left"), F.expr("cast(array() as array<long>)").alias("places"))


def fit_next(taken: Column, x: Column) -> Column:
    """Take the next document if it fits in what is left."""
    more = F.struct((taken.left - x.size).alias("left"), F.array_append(taken.places, x.place).alias("places"))
    return F.when(x.size <= taken.left, more).otherwise(taken)


def take_long(units: DataFrame, plan: DataFrame) -> DataFrame:
    """Settle which very long documents share what is ``left`` of their group: their ``places``, and what is left then.

    A group has fewer than LONG of them.  The longest that fits goes first.  If all others together
    can't fill the rest, one more is taken where that misses the rest by less."""
    long = units.where("long").groupBy("sources").agg(F.sort_array(F.collect_list(F.struct("size", "place")), False).alias("long"))
    none = F.expr("cast(array() as array<struct<size: long, place: long>>)")
    begun = of_groups(plan.where("left > 0").select("sources", "left", "total"), long, "left").withColumn("long", F.coalesce("long", none))
    begun = begun.withColumn("end", F.aggregate("long", nothing_taken(), fit_next))
    short = F.col("end.left") - F.col("total") + F.aggregate("long", F.lit(0).cast("long"), lambda n, x: n + x.size)
    others = F.filter("long", lambda x: ~F.array_contains("end.places", x.place))
    begun = begun.withColumn("next", F.array_min(F.transform(others, lambda x: F.struct((x.size - F.col("end.left")).alias("gap"), x.place.alias("place")))))
    over = F.coalesce(F.col("next.gap") < short, F.lit(False))
    return begun.select("sources", F.when(over, 0).otherwise(F.col("end.left")).alias("left"), F.when(over, F.array_append("end.places", F.col("next.place"))).otherwise(F.col("end.places")).alias("places"))


def take(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``repeats`` to documents: ``times`` of their group in ``plan``, and once more for those
    that share what is ``left``.

    Very long documents are settled first.  Then goes through a group's others by ``place`` and takes
    each that still fits: whole bins first, then single documents until none fits.  Documents at one
    place (those that are equal in key) are taken together."""
    units = sized.groupBy("sources", "place").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    units = saved(of_groups(units, plan.select("sources", "total")).withColumn("long", F.col("size") * LONG > F.col("total")).drop("total"), "mix-units")
    repeated = saved(units.where("n > 1").select(F.col("sources").alias("_s"), F.col("place").alias("_p"), F.col("size").alias("_whole")), "mix-repeated")
    begun = saved(take_long(units, plan), "mix-long")
    others = units.where("not long").select("sources", "place", "size")
    state = begun.select("sources", "left", F.lit(0).cast("long").alias("first"), F.expr("cast(array() as array<struct<until: long, fits: long>>)").alias("cuts"))
    for level in (1, 2):
        shift = PLACE_BITS - level * BIN_BITS
        end = F.col("first") + (1 << shift + BIN_BITS)
        inside = of_groups(others, state.select("sources", "left", "first")).where((F.col("place") >= F.col("first")) & (F.col("place") < end) & (F.col("size") <= F.col("left")))
        bins = inside.groupBy("sources", "left", F.shiftright("place", shift).alias("bin")).agg(F.sum("size").alias("n"))
        upto = bins.withColumn("upto", F.sum("n").over(Window.partitionBy("sources").orderBy("bin")))
        fits = F.col("upto") <= F.col("left")
        found = upto.groupBy("sources").agg(F.max(F.when(fits, F.col("upto"))).alias("taken"), F.min(F.when(~fits, F.col("bin"))).alias("cut"))
        until = F.coalesce(F.shiftleft("cut", shift), end)
        cuts = F.concat("cuts", F.array(F.struct(until.alias("until"), F.col("left").alias("fits"))))
        state = saved(of_groups(state, found, "left").select("sources", (F.col("left") - F.coalesce("taken", F.lit(0))).alias("left"), until.alias("first"), cuts.alias("cuts")), "mix-cuts")

    picked = [begun.select("sources", F.explode("places").alias("place"))]
    order = Window.partitionBy("sources").orderBy("place")
    now = state.select("sources", "left", "first")
    while True:
        fitting = of_groups(others, now).where((F.col("place") >= F.col("first")) & F.col("size").between(F.lit(1), F.col("left")))
        nearest = fitting.withColumn("n", F.row_number().over(order)).where(F.col("n") <= TURN).groupBy("sources", "left").agg(F.sort_array(F.collect_list(F.struct("place", "size"))).alias("next"))
        turn = saved(nearest.select("sources", F.aggregate("next", nothing_taken(), fit_next).alias("end"), (F.element_at("next", -1).place + 1).alias("first")), "mix-turn")
        if turn.isEmpty():
            break
        picked.append(turn.select("sources", F.explode("end.places").alias("place")))
        state = saved(of_groups(state.drop("first"), turn.select("sources", F.col("end.left").alias("_left"), "first"), "left").select("sources", F.coalesce("_left", "left").alias("left"), "first", "cuts"), "mix-state")
        now = state.where("first is not null").select("sources", "left", "first")

    cut = lambda size: F.exists("cuts", lambda c: (F.col("place") < c.until) & (size <= c.fits))
    gap = F.col("size") - F.col("left")
    over = of_groups(units.select("sources", "place", "size"), state.select("sources", "left", "cuts")).where((gap > 0) & (gap < F.col("left")) & ~cut(F.col("size")))
    places = sized.select("sources", "place").limit(0)
    for more in picked:
        places = places.union(more)
    at = [F.col("sources").eqNullSafe(F.col("_s")), F.col("place") == F.col("_p")]
    named = lambda df: df.select(F.col("sources").alias("_s"), F.col("place").alias("_p"))
    filler = over.join(named(places), at, "left_anti").groupBy("sources").agg(F.min(F.struct(gap.alias("gap"), "place")).place.alias("place"))
    chosen = saved(places.union(filler), "mix-picked")
    rows = sized.join(repeated, at, "left").withColumn("_whole", F.coalesce("_whole", "size")).drop("_s", "_p")
    rows = rows.join(named(chosen).withColumn("_picked", F.lit(1)), at, "left").drop("_s", "_p")
    rows = of_groups(of_groups(rows, plan), state.select("sources", "cuts"), "left")
    more = F.col("_picked").isNotNull() | F.coalesce(cut(F.col("_whole")), F.lit(False))
    return rows.withColumn("repeats", F.col("times") + more.cast("int"))


def plan_groups(sized: DataFrame, weights: Sequence[float], max_repeats: int, max_groups: int) -> DataFrame:
    """For each set of sources: how many ``times`` all its documents are taken, and the size ``left`` to some.

    A source whose documents have no other source gets its target from them, in Spark.  The driver
    solves the flow for the rest."""
    groups = saved(sized.groupBy("sources").agg(F.sum("size").alias("total")), "mix-groups")
    member = groups.select("sources", "total", F.posexplode("sources").alias("i", "source"))
    sizes = member.groupBy("source").agg(F.sum("total").alias("size"), F.max(F.size("sources") > 1).alias("shared"))
    wanted = targets(sizes, weights, max_repeats).withColumnRenamed("source", "_source")
    of_each = member.join(wanted, F.col("source").eqNullSafe(F.col("_source"))).groupBy("sources", "total")
    known = of_each.agg(F.sort_array(F.collect_list(F.struct("i", "size", "target"))).alias("of"), F.max("shared").alias("shared"))
    known = saved(known.select("sources", "total", F.col("of.size").alias("source_sizes"), F.col("of.target").alias("targets"), "shared"), "mix-targets")
    take = F.round(F.col("targets")[0]).cast("long")
    whole = F.greatest("total", F.lit(1))
    alone = known.where("not shared").drop("shared").withColumn("times", F.floor(take / whole)).withColumn("left", take - F.col("times") * whole)

    shared = known.where("shared").drop("shared").orderBy("sources").limit(max_groups + 1).collect()
    if not shared:
        return alone
    if len(shared) > max_groups:
        raise ValueError(f"documents have more than {max_groups} different sets of sources that overlap")
    quotas = {s: round(t) for g in shared for s, t in zip(g.sources, g.targets, strict=True)}
    number = {s: i for i, s in enumerate(quotas)}
    taken = min_cost_flow([g.total for g in shared], [[number[s] for s in g.sources] for g in shared], list(quotas.values()), max_repeats)
    rows = [(*g, *divmod(t, max(1, g.total))) for g, t in zip(shared, taken, strict=True)]
    return alone.union(sized.sparkSession.createDataFrame(rows, alone.schema))


def mix(docs: DataFrame, size: Column, sources: Column, weights: Sequence[float], max_repeats: int = 3,
        seed: int = 0, key: str = "doc_id", max_groups: int = 5000) -> DataFrame:
    """Choose how often each document is taken so that every source comes near its target.

    ``sources`` is an array of the sources that a document belongs to; null or an empty array is a
    source of its own, named null.  Documents with the same sources form a group.  There may be any
    number of sources.  Of groups that share a source with another, the driver gets one sum each (it
    fails over ``max_groups``) and solves the flow from groups to sources.  A group's documents are
    all taken the same number of times.  What is left goes to very long ones first, then to those
    that still fit, in the order of a hash of ``key`` and ``seed``, and last to the one that fills the
    rest best.  Documents of size 0, such as null or empty texts, count for nothing but have a row.

    Returns ``key``, ``size``, ``repeats`` (0 to ``max_repeats``), ``sources``, ``source_sizes`` and
    ``targets`` (in that order).  Rows that are equal in ``key`` are taken equally often."""
    own = F.when(F.size(sources) > 0, F.array_sort(F.array_distinct(sources))).otherwise(F.array(F.lit(None).cast("string")))
    place = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << PLACE_BITS))
    sized = saved(docs.select(F.col(key).alias("id"), size.cast("long").alias("size"), own.alias("sources"), place.alias("place")), "document-sizes")
    plan = saved(plan_groups(sized, weights, max_repeats, max_groups), "mix-plan")
    return take(sized, plan).withColumnRenamed("id", key).select(key, "size", "repeats", "sources", "source_sizes", "targets")


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all documents so that their sources weigh 5, 2 and 1 in turn, none repeated over three times."""
    docs = table(spark, tables, "documents")
    mixed = mix(docs, word_count(F.col("text")), F.array("source"), (5, 2, 1))
    return mixed.select("doc_id", "size", F.col("source_sizes")[0].alias("source_size"), F.col("targets")[0].alias("target"), (F.col("size") * F.col("repeats")).alias("taken"))
