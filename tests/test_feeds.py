"""XML feeds: what is well-formed, and that malformed files are reported and change no other."""

from quarry.sources.feeds import import_feeds, xml_error

# Made-up feeds, each followed by whether it is well-formed.
FEEDS = [('<?xml version="1.0" encoding="latin-1"?>\n<C><a:BODY>no</a:BODY><Body x="1">é &lt;b&gt; <P>two</P></Body><BODY/></C>', True), ("<C/>", True),
         ('<!DOCTYPE C [<!ENTITY e "x">]><C><BODY>&e;</BODY></C>', True), ("<C><BODY>x</body></C>", False), ("<C><BODY>&middot;</BODY></C>", False), ("<C>", False), ("", False),
         ("<C/><C/>", False), ("<C a='1' a='2'/>", False), ('<!DOCTYPE C SYSTEM "far.dtd"><C>&far;</C>', False), ("<C>\x01</C>", False), ("text", False)]


def test_well_formed_documents():
    assert [xml_error(text) is None for text, _ in FEEDS] == [good for _, good in FEEDS]


def test_malformed_files_are_reported(spark, scratch):
    rows = [(i, text) for i, (text, _) in enumerate(FEEDS) if text]
    spark.createDataFrame(rows, "n int, markup string").repartition("n").write.partitionBy("n").text(f"{scratch}/feeds")
    found = {int(r.path.split("n=")[1].split("/")[0]): r for r in import_feeds(spark, f"{scratch}/feeds", f"{scratch}/bad").collect()}
    assert {i: r.reason is None for i, r in found.items()} == {i: FEEDS[i][1] for i, _ in rows}
    assert found[1].bodies == [] and found[3].bodies is None and found[0].bodies[0] == "é <b> two"
    assert {r.path: r.reason for r in spark.read.parquet(f"{scratch}/bad").collect()} == {r.path: r.reason for r in found.values() if r.reason}
