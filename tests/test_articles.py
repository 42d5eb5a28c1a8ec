"""The table of articles: broken feeds, articles that are sent again, and the stored feeds."""

import datetime
import html
import os
import re

import pytest

from quarry.operators.articles import article_table, find_articles

# Made-up feeds.  The first two break off: within a body, and within a start tag.
FEEDS = {
    "b": '<C><ARTICLE NEWID="1"><DATE>5-Feb-2025 20:13:47.25</DATE><TITLE>A &amp;lt; b</TITLE><BODY>one<P>two</BODY></ARTICLE>'
         '<article oldid="9" newid=\'2\'><Title></Title><Body class="x">cut off <B>he',
    "a": '<ARTICLE NEWID="1"><TITLE>old</TITLE></ARTICLE><ARTICLE NEWID = 3 ><BODY>open<ARTICLE NEWID="4"><DATE>31-Feb-2025 20:13:47</DATE><TEXT/></ARTICLE >'
         '<ARTICLE NEWID="-5"><DATE>1-Xyz-2025 00:00:00</DATE><BODY>first</BODY><BODY>second</BODY></ARTICLE><ARTICLE NEWID="6',
    "c": '<ARTICLE><BODY>x</BODY></ARTICLE><ARTICLE NEWID="x7"/><ARTICLE NEWID="99999999999999999999"><BODY>y</ARTICLE><ARTICLE NEWID="1.5">z'
         '<ARTICLE NEWID="2"><BODY>sent again</BODY></ARTICLE><ARTICLE NEWID="2"><TITLE>last</TITLE></ARTICLE>', "d": "", "e": "no articles <b>here</b>"}


def test_broken_and_repeated_articles(spark):
    good, bad = find_articles(spark.createDataFrame(list(FEEDS.items()), "path string, markup string"))
    at = datetime.datetime(2025, 2, 5, 20, 13, 47, 250_000)
    assert sorted(map(tuple, article_table(good).collect())) == [
        (-5, None, None, "first", 1), (1, at, "A &lt; b", "one two", 2), (2, None, "last", None, 3), (3, None, None, "open", 1), (4, None, None, None, 1)]
    assert sorted((r.path, r.position, r.reason[:8]) for r in bad.collect()) == [("c", 0, "no NEWID"), ("c", 1, "NEWID is"), ("c", 2, "NEWID is"), ("c", 3, "NEWID is")]
