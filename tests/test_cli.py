from quarry import cli


def test_usage_on_missing_arguments(capsys):
    assert cli.main([]) == 2
    assert cli.main(["kmeans", "points.parquet"]) == 2
    assert cli.main(["kmeans", "points.parquet", "three", "10"]) == 2
    assert cli.main(["word-count", "only-input"]) == 2
    assert "usage:" in capsys.readouterr().err
