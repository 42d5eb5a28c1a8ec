"""What jobs write beside their result, and the command line's jobs."""

import json
from pathlib import Path

import numpy as np
import pytest

from quarry import cli
from quarry.plans import auction, corpus, points, svm
from quarry.session import shared_dir, table


def written(spark, name, job, tables):
    """The job's rows, and the one new folder that it wrote under ``name``."""
    base = Path(shared_dir(spark).removeprefix("file:")) / "quarry-out" / name
    before = set(base.glob("*"))
    rows = job(spark, tables).collect()
    (folder,) = set(base.glob("*")) - before
    return rows, str(folder)


def test_lines_with_a_are_saved(spark, sf0001):
    (row,), folder = written(spark, "lines_with_a", corpus.line_filter_count_save, sf0001)
    saved = sorted(r.value for r in spark.read.option("lineSep", "\n").text(folder).collect())
    assert len(saved) == row.lines_with_a
    assert saved == sorted(r.value for r in table(spark, sf0001, "corpus_lines").collect() if "a" in r.value)


@pytest.mark.parametrize("name,job,source,key", [
    ("svm_quarantine", svm.sparse_svm_parse, "svm_lines", "line_id"),
    ("auction_quarantine", auction.auction_field_parse, "auction_rounds", "round_id")])
def test_rows_are_returned_or_quarantined(spark, sf001, name, job, source, key):
    rows, folder = written(spark, name, job, sf001)
    bad = [r[key] for r in spark.read.parquet(folder).collect()]
    assert sorted([r[key] for r in rows] + bad) == sorted(r[key] for r in table(spark, sf001, source).collect())


def test_command_line_word_count(spark, sf0001, scratch):
    args = ["word-count", f"{sf0001}/corpus_lines.parquet", f"{scratch}/counts"]
    assert cli.main(args) == 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        cli.main(args)
    assert cli.main([*args, "--overwrite"]) == 0
    want = corpus.word_count_by_word(spark, sf0001).collect()
    assert sorted(spark.read.parquet(f"{scratch}/counts").collect()) == sorted(want)


def test_command_line_kmeans(spark, sf0001, capsys):
    assert cli.main(["kmeans", f"{sf0001}/named_points.parquet", "4", "5"]) == 0
    out = capsys.readouterr().out
    assert out.count("center ") == 4 and "cost: " in out


def test_number_of_groups(spark):
    """Three clumps far apart, with a repeated point: three groups are best, as by brute force."""
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(c, 0.1, (12, 3)) for c in (0, 5, 10)])
    x[1] = x[0]
    rows = points.compare_k(spark.createDataFrame([(r.tolist(),) for r in x], "features array<double>"), range(2, 5)).collect()
    assert [r.k for r in rows if r.chosen] == [3]
    apart, group = ((x[:, None] - x) ** 2).sum(-1), np.arange(36) // 12
    own = np.array([apart[i, group == group[i]].sum() / 11 for i in range(36)])
    other = np.array([min(apart[i, group == g].mean() for g in range(3) if g != group[i]) for i in range(36)])
    assert rows[1].silhouette == pytest.approx(np.mean((other - own) / np.maximum(own, other)))
    assert rows[1].cost == pytest.approx(sum(((x[group == g] - x[group == g].mean(0)) ** 2).sum() for g in range(3)))
