"""What a word is: a run of characters other than the six ASCII white space ones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of words in ``text`` as a long; 0 for null, empty and blank texts."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))) \
        .otherwise(0).cast("long")


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text`` in order, as UTF-8; ``bytes.split`` parts at exactly those six characters."""
    return (text or "").encode("utf-8", "surrogatepass").split()
