"""Word and text-shape helpers shared by the text operators."""

from __future__ import annotations

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = " \t\n\x0b\x0c\r"


def words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8 bytes; splits at ASCII white space only."""
    return (text or "").encode("utf-8", "replace").split()
