"""The same text rules as plain Python, for functions that run inside tasks on pandas batches."""

from __future__ import annotations


def split_tokens(text: str) -> list[str]:
    """Split on U+0020 only, dropping trailing empty tokens ('' -> [''], '  ' -> [])."""
    if text == "":
        return [""]
    stripped = text.rstrip(" ")
    if stripped == "":
        return []
    return stripped.split(" ")


def utf16_len(text: str) -> int:
    """Length in UTF-16 code units."""
    return len(text.encode("utf-16-le")) // 2


def longer_line(a: str, b: str) -> str:
    """Of two lines keep the longer (UTF-16 units); on equal length the smaller by UTF-16 units."""
    la, lb = utf16_len(a), utf16_len(b)
    if la != lb:
        return a if la > lb else b
    return a if a.encode("utf-16-be") <= b.encode("utf-16-be") else b
