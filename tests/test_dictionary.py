from quarry.functions.pytext import split_tokens
from quarry.operators.dictionary import build_dictionary, decode_ids, encode_lines, extend_dictionary


def corpus(spark, rows):
    return spark.createDataFrame(rows, "line_id long, path string, line_no int, value string")


# Corpus lines made up for the test, with repeated words, blank and space-only lines.
ROWS = [
    (10, "b.txt", 1, "zeta alpha"),
    (11, "a.txt", 2, "beta  alpha"),
    (12, "a.txt", 1, "Alpha alpha"),
    (13, "b.txt", 2, "  "),
    (14, "c.txt", 1, ""),
]


def brute_force_ids(rows):
    ids = {}
    for _, _, _, v in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        for t in split_tokens(v):
            ids.setdefault(t, len(ids) + 1)
    return ids


def test_build_first_seen(spark):
    got = {r.word: r.id for r in build_dictionary(corpus(spark, ROWS)).collect()}
    assert got == brute_force_ids(ROWS)
    assert got["Alpha"] == 1 and got["alpha"] == 2


def test_extend_keeps_ids_and_is_idempotent(spark):
    stored = build_dictionary(corpus(spark, ROWS[:2])).checkpoint(eager=True)
    before = {r.word: r.id for r in stored.collect()}
    new = corpus(spark, ROWS[2:])
    merged = extend_dictionary(stored, new).checkpoint(eager=True)
    after = {r.word: r.id for r in merged.collect()}
    for w, i in before.items():
        assert after[w] == i
    assert sorted(after.values()) == list(range(1, len(after) + 1))
    again = {r.word: r.id for r in extend_dictionary(merged, new).collect()}
    assert again == after


def test_encode_decode_round_trip(spark):
    df = corpus(spark, ROWS)
    d = build_dictionary(df).checkpoint(eager=True)
    enc = {r.line_id: r.ids for r in encode_lines(df, d).collect()}
    assert enc[13] == []
    words = {r.id: r.word for r in d.collect()}
    for lid, _, _, v in ROWS:
        assert [words[i] for i in enc[lid]] == split_tokens(v)
    ids = spark.createDataFrame([(0,), (1,), (None,), (99,)], "id long")
    dec = {r.id: r.word for r in decode_ids(ids, d).collect()}
    assert dec[0] is None and dec[None] is None and dec[99] is None and dec[1] == words[1]
