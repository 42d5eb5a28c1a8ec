from quarry.functions.pytext import longer_line, split_tokens, utf16_len
from quarry.functions.text import tokenize, utf16_key, utf16_length
from quarry.operators.words import explode_tokens, pair_lines, sort_by_word, word_counts

# Lines made up for the test: doubled and trailing spaces, leading space, empty, spaces only, a tab,
# CJK, an emoji outside the BMP, a fullwidth comma (U+FF0C sorts after surrogates in UTF-16).
ODD = ["a  b  ", " a", "", "  ", "x\ty ", "中文 词", "smile 😀", "，", "Word word, word", "a  b  "]


def lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")


def test_tokenize_examples(spark):
    got = {r.line_id: r.t for r in lines(spark, ODD).select("line_id", tokenize("value").alias("t")).collect()}
    assert got[0] == ["a", "", "b"]
    assert got[1] == ["", "a"]
    assert got[2] == [""]
    assert got[3] == []
    assert got[4] == ["x\ty"]
    for i, v in enumerate(ODD):
        assert got[i] == split_tokens(v)


def test_utf16_length(spark):
    got = {r.line_id: r.n for r in lines(spark, ODD).select("line_id", utf16_length("value").alias("n")).collect()}
    assert got[6] == len("smile ") + 2
    assert got[5] == 4
    assert got[2] == 0
    for i, v in enumerate(ODD):
        assert got[i] == utf16_len(v)


def test_word_counts_laws_and_utf16_order(spark):
    df = lines(spark, ODD)
    counts = sort_by_word(word_counts(df)).collect()
    expected = {}
    for v in ODD:
        for t in split_tokens(v):
            expected[t] = expected.get(t, 0) + 1
    assert {r.word: r["count"] for r in counts} == expected
    assert sum(r["count"] for r in counts) == sum(len(split_tokens(v)) for v in ODD)
    words = [r.word for r in counts]
    assert words == sorted(expected, key=lambda w: w.encode("utf-16-be"))
    assert words.index("😀") < words.index("，")


def test_explode_positions(spark):
    rows = explode_tokens(lines(spark, ["a  b  ", "  ", ""])).collect()
    assert sorted((r.line_id, r.position, r.word) for r in rows) == [(0, 0, "a"), (0, 1, ""), (0, 2, "b"), (2, 0, "")]


def test_pair_lines_unescaped(spark):
    df = spark.createDataFrame([("a,b)", 2), ("", 1)], "word string, count long")
    assert sorted(r.line for r in pair_lines(df).collect()) == ["(,1)", "(a,b),2)"]


def test_utf16_key_orders_like_java(spark):
    df = spark.createDataFrame([("，",), ("😀",), ("a",)], "w string")
    got = [r.w for r in df.orderBy(utf16_key("w")).collect()]
    assert got == ["a", "😀", "，"]


def test_longer_line():
    assert longer_line("ab", "abc") == "abc"
    assert longer_line("b", "a") == "a"
    assert longer_line("😀", "ab") == "ab"
