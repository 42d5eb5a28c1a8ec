import os

import pytest

from quarry.sources.libsvm import parse_sparse_lines, read_libsvm, write_libsvm
from quarry.sources.text import read_lines, read_numbered_lines, write_files_by_key, write_lines


def test_files_by_key_round_trip_with_crlf_and_blank_lines(spark, scratch):
    # File contents made up for the test.
    rows = [("notes.md", i, v) for i, v in enumerate(["# title", "", "  indented ", "tab\there", "end"], start=1)]
    rows += [("dir/plain.txt", i, v) for i, v in enumerate(["one", "", "   ", "三 四", "😀 x"], start=1)]
    rows += [("big.txt", i, f"line {i} " + "w" * (i % 7)) for i in range(1, 3001)]
    df = spark.createDataFrame(rows, "path string, line_no int, value string").repartition(5)
    out = os.path.join(scratch, "folder")
    write_files_by_key(df, out)
    md = [f for root, _, fs in os.walk(out) for f in fs if f.endswith(".txt") and "notes.md" in root]
    raw = open(os.path.join([r for r, _, fs in os.walk(out) if "notes.md" in r][0], md[0]), "rb").read()
    assert raw.startswith(b"# title\r\n\r\n")
    back = read_numbered_lines(spark, out).collect()
    assert sorted((r.path, r.line_no, r.value) for r in back) == sorted(rows)


def test_numbered_lines_across_file_blocks(spark, scratch):
    rows = [("f.txt", i, f"{i:06d} " + "x" * 50) for i in range(1, 20001)]
    out = os.path.join(scratch, "blocks")
    write_files_by_key(spark.createDataFrame(rows, "path string, line_no int, value string"), out)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        assert spark.read.text(out).rdd.getNumPartitions() > 1
        back = read_numbered_lines(spark, out).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted((r.path, r.line_no, r.value) for r in back) == rows


def test_write_lines_refuses_existing_folder(spark, scratch):
    df = spark.createDataFrame([("a",)], "value string")
    out = os.path.join(scratch, "lines")
    write_lines(df, out)
    with pytest.raises(Exception):
        write_lines(df, out)
    write_lines(df, out, mode="overwrite")
    assert [r.value for r in read_lines(spark, out).collect()] == ["a"]


# Made-up sparse lines for the test, including malformed ones.
SVM = [(1, "1 1:5 3:7"), (2, "0  2:1   600:255  "), (3, ""), (4, "1 3:1 2:4"), (5, "x 1:1"),
       (6, "1 0:3"), (7, "0 4: 5"), (11, "1 7"), (8, "1.0"), (9, "   "), (10, "0.0 10:2.5")]


@pytest.mark.parametrize("materialize", [False, True])
def test_parse_sparse_lines(spark, materialize):
    good, bad = parse_sparse_lines(spark.createDataFrame(SVM, "line_id long, value string"), materialize=materialize)
    g = {r.line_id: (r.label, r.indices, r.values) for r in good.collect()}
    b = {r.line_id: r.reason for r in bad.collect()}
    assert g[1] == (1.0, [0, 2], [5.0, 7.0])
    assert g[2] == (0.0, [1, 599], [1.0, 255.0])
    assert g[8] == (1.0, [], [])
    assert g[10] == (0.0, [9], [2.5])
    assert set(b) == {4, 5, 6, 7, 11}
    assert "ascending" in b[4] and "below 1" in b[6]
    assert 3 not in g and 9 not in g and 3 not in b


def test_libsvm_round_trip(spark, scratch):
    good, _ = parse_sparse_lines(spark.createDataFrame(SVM, "line_id long, value string"))
    out = os.path.join(scratch, "svm")
    write_libsvm(good, out)
    back = read_libsvm(spark, out, 600).collect()
    assert len(back) == good.count()
    assert {(r.label, tuple(r.features.indices)) for r in back} == {
        (r.label, tuple(r.indices)) for r in good.collect()}


def test_wide_lines_parse_and_odd_numbers_are_quarantined(spark):
    wide = "1 " + " ".join(f"{i}:2" for i in range(1, 20_001))
    lines = [(1, wide), (2, "NaN 1:2"), (3, "1f 1:2"), (4, "1 99999999999999999999:1"), (5, "0")]
    good, bad = parse_sparse_lines(spark.createDataFrame(lines, "line_id long, value string"))
    assert {r.line_id: len(r["values"]) for r in good.collect()} == {1: 20_000, 5: 0}
    assert {r.line_id for r in bad.collect()} == {2, 3, 4}
