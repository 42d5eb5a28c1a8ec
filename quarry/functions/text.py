"""Text expressions: the split rule, UTF-16 lengths and UTF-16 ordering.

Everything here is a JVM-side column expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(c) -> Column:
    """Split on the space U+0020 only, dropping trailing empty tokens.

    Leading and inner empty tokens stay as ''.  An empty text gives [''], a text of only
    spaces gives [], and case, punctuation, tabs and Unicode are kept.
    ('a  b  ' -> ['a', '', 'b'], ' a' -> ['', 'a'].)
    """
    c = _col(c)
    trimmed = F.rtrim(c)  # rtrim removes U+0020 only
    return (F.when(c == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def utf16_length(c) -> Column:
    """Length in UTF-16 code units: a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(_col(c), "UTF-16LE")) / 2).cast("int")


def utf16_key(c) -> Column:
    """A binary sort key whose byte order is the UTF-16 code-unit order of the string."""
    return F.encode(_col(c), "UTF-16BE")


def token_count(c) -> Column:
    """Number of tokens under :func:`tokenize`."""
    return F.size(tokenize(c))
