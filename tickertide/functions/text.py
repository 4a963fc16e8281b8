"""String expressions: hashtags, case folding and whitespace splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A hashtag is '#' followed by a maximal run of Unicode letters, Unicode
# digits or underscores. Java's \w is ASCII-only, so the classes are spelled
# out to keep accented and non-Latin tags whole.
HASHTAG_PATTERN = r"#[\p{L}\p{N}_]+"

# Unicode white space (Java's \s with UNICODE_CHARACTER_CLASS) plus the four
# ASCII separator controls that Python's str.split also treats as blanks.
WHITESPACE_PATTERN = r"(?U)[\s\x1c-\x1f]+"


def hashtags(text: Column) -> Column:
    """Every hashtag in ``text`` in order of appearance, case kept, repeats kept."""
    return F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), 0)


def lower_all(values: Column) -> Column:
    """Unicode lower case of each element of a string array."""
    return F.transform(values, lambda v: F.lower(v))


def whitespace_terms(text: Column) -> Column:
    """The non-empty pieces of ``text`` between runs of white space, as written."""
    return F.filter(F.split(text, WHITESPACE_PATTERN), lambda t: F.length(t) > 0)
