import os

import pytest

from quarry.sources import delimited as d


# All lines below are made up for the test.


def text(spark, lines):
    return spark.createDataFrame([(v,) for v in lines], "value string")


def test_vector_lines_trim_and_round_trip(spark):
    got = [r.features for r in d.parse_vector_lines(text(spark, [" 1 2.5 .28\r", "\t0 0 3 "])).collect()]
    assert got == [[1.0, 2.5, 0.28], [0.0, 0.0, 3.0]]
    rows = spark.createDataFrame([([0.1, 1e-7, 123456.789],), ([0.0],)], "features array<double>")
    back = d.parse_vector_lines(d.vector_lines(rows)).collect()
    assert [r.features for r in back] == [[0.1, 1e-7, 123456.789], [0.0]]


def test_named_vectors_keep_name(spark):
    got = d.parse_named_vector_lines(text(spark, ["风地 0.1 0.2 0.3", "point-velshi 1 1 1"])).collect()
    assert [(r.name, r.features) for r in got] == [("风地", [0.1, 0.2, 0.3]), ("point-velshi", [1.0, 1.0, 1.0])]


def test_labeled_lines(spark):
    a = d.parse_labeled_text_lines(text(spark, ["2,0.1 3 4"])).first()
    assert (a.label, a.features) == (2.0, [0.1, 3.0, 4.0])
    b = d.parse_labeled_csv_lines(text(spark, ["1,14.23,1.71,.28"])).first()
    assert (b.label, b.features) == (1.0, [14.23, 1.71, 0.28])
    rows = spark.createDataFrame([(3.0, [1.5, 0.0, 2.25])], "label double, features array<double>")
    assert d.parse_labeled_csv_lines(d.labeled_csv_lines(rows)).first().features == [1.5, 0.0, 2.25]
    assert d.parse_labeled_text_lines(d.labeled_text_lines(rows)).first().features == [1.5, 0.0, 2.25]


def test_bad_number_fails(spark):
    with pytest.raises(Exception):
        d.parse_labeled_csv_lines(text(spark, ["1,2,x"])).collect()


def test_rating_lines_ignore_extra_fields(spark):
    got = d.parse_rating_lines(text(spark, ["1,2,5.0,978300760", " 7 ,8,0.5"])).collect()
    assert [(r.user, r.item, r.rating) for r in got] == [(1, 2, 5.0), (7, 8, 0.5)]


def test_auction_csv_round_trip(spark, scratch):
    rows = [("2014年1", 7400, 12000.0, 13300.5, "11:29:41", "第9", 22000, 10000.0),
            ("2015年12", 7500, 80000.0, 81000.0, None, "第10", 180000, None)]
    df = spark.createDataFrame(rows, d.AUCTION_CSV_SCHEMA)
    out = os.path.join(scratch, "auction")
    d.write_auction_csv(df, out)
    back = d.read_auction_csv(spark, out).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)
