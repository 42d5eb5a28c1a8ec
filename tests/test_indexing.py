import pytest
from pyspark.sql import functions as F

from quarry.operators.indexing import positional_zip, row_index, seeded_split


def numbered(spark, parts):
    # Paths with a hot one, repeated line numbers across paths, and unordered input.
    rows = [(i, f"p{(i * 7) % 3}", (i * 13) % 50, f"v{i}") for i in range(300)]
    return spark.createDataFrame(rows, "line_id long, path string, line_no int, value string").repartition(parts)


@pytest.mark.parametrize("parts", [1, 7])
def test_row_index_gap_free_and_partition_independent(spark, parts):
    df = numbered(spark, parts)
    got = row_index(df, ["path", "line_no", "line_id"]).collect()
    idx = sorted(r.row_index for r in got)
    assert idx == list(range(300))
    order = sorted(got, key=lambda r: (r.path, r.line_no, r.line_id))
    assert [r.row_index for r in order] == list(range(300))


def test_row_index_start(spark):
    got = row_index(numbered(spark, 3), ["line_id"], "id", start=1).orderBy("id").collect()
    assert [r.id for r in got] == list(range(1, 301))


def test_positional_zip_pairs_and_fails_on_size(spark):
    a = spark.createDataFrame([(i, f"x{i}") for i in range(20)], "k long, v string")
    b = spark.createDataFrame([(i, i * 2) for i in range(20)], "k2 long, w long")
    got = positional_zip(a, b, ["k"], ["k2"]).collect()
    assert all(r.w == 2 * r.k for r in got) and len(got) == 20
    short = b.where(F.col("k2") < 19)
    with pytest.raises(Exception):
        positional_zip(a, short, ["k"], ["k2"]).collect()


def test_seeded_split_stable(spark):
    df = spark.range(5000).withColumnRenamed("id", "sample_id")
    one = {r.sample_id: r.in_train for r in seeded_split(df.repartition(1), "sample_id").collect()}
    many = {r.sample_id: r.in_train for r in seeded_split(df.repartition(7), "sample_id").collect()}
    assert one == many
    share = sum(one.values()) / len(one)
    assert abs(share - 0.7) < 0.02


def test_scale_conf_sizes_partitions():
    from quarry.session import scale_conf
    conf = scale_conf(100 * (1 << 40), cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert int(scale_conf(1 << 20, cores=8)["spark.sql.shuffle.partitions"]) == 16
