from pyspark.sql import functions as F

from quarry.functions.pytext import longer_line, split_tokens, utf16_len
from quarry.functions.text import utf16_length
from quarry.operators import udfs
from quarry.plans.corpus import token_counts_per_partition, trimmed_utf16_length, distinct_tokens_first

# Lines made up for the test.
LINES = [(1, "p", "  hi  there "), (2, "p", "😀 a a"), (3, "q", ""), (4, "q", "   "), (5, "q", "b b\tb"),
         (6, "r", "zz"), (7, "r", "yy"), (8, "p", "longest line here")]


def lines(spark, parts=3):
    return spark.createDataFrame(LINES, "line_id long, path string, value string").repartition(parts)


def test_map_column_equals_builtin(spark):
    df = lines(spark)
    got = {r.line_id: r.result for r in udfs.map_column(df, trimmed_utf16_length, "value", "result", "int",
                                                         keep=("line_id",)).collect()}
    builtin = {r.line_id: r.n for r in df.select("line_id", utf16_length(F.trim("value")).alias("n")).collect()}
    assert got == builtin


def test_flat_map_column(spark):
    got = udfs.flat_map_column(lines(spark), distinct_tokens_first, "value", "token string, first_position int",
                               keep=("line_id",)).collect()
    exp = sorted((lid, t, p) for lid, _, v in LINES for t, p in distinct_tokens_first(v))
    assert sorted((r.line_id, r.token, r.first_position) for r in got) == exp
    assert not [r for r in got if r.line_id == 4]


def test_reduce_by_key_is_grouping_independent(spark):
    exp = {}
    for _, k, v in LINES:
        exp[k] = longer_line(exp[k], v) if k in exp else v
    for parts in (1, 5):
        got = {r.path: r.value for r in udfs.reduce_by_key(lines(spark, parts), "path", "value", longer_line).collect()}
        assert got == exp
    small = {r.path: r.value for r in udfs.reduce_by_key(lines(spark, 4), "path", "value", longer_line,
                                                           flush_at=1).collect()}
    assert small == exp
    assert utf16_len(exp["p"]) == 17


def test_map_partitions(spark):
    got = udfs.map_partitions(lines(spark).select("line_id", "value"), token_counts_per_partition,
                              "line_id long, token_count int").collect()
    assert {r.line_id: r.token_count for r in got} == {lid: len(split_tokens(v)) for lid, _, v in LINES}


def test_the_last_step_of_a_reducer_stays_small(spark):
    for parts in (8, 40):
        df = spark.range(0, 400, 1, parts).selectExpr("'hot' AS k", "id AS v")
        few = udfs.reduce_within_groups(df, "k", "v", max, flush_at=5, fan_in=4)
        assert few.count() == 4
        assert udfs.reduce_by_key(df, "k", "v", max, fan_in=4).collect() == [("hot", 399)]
