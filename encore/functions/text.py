"""String building blocks shared by the ingest and text jobs.

All patterns run inside the JVM (Java regex), so they stay within whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character: a letter or digit of any script, or the underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"
# Words of two or more such characters (the tokenizer of the text and word-cloud jobs).
WORD_2PLUS = WORD_CHAR + "{2,}"
# A hashtag: '#' and a maximal run of word characters; group 1 is the tag text.
HASHTAG = "#(" + WORD_CHAR + "+)"
# Tokens separated by runs of any Unicode white space.
NON_SPACE = r"(?U)\S+"

# A Python-style list literal of single-quoted strings: "['Rock', 'Jazz']" or "[]".
# Possessive quantifiers keep the matcher from using the stack once per element.
LIST_LITERAL = r"^\[\s*+(?:'[^']*+'\s*+(?:,\s*+'[^']*+'\s*+)*+)?+\]$"
# A point literal "(lat, lon)" of two decimal numbers.
_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
POINT_LITERAL = r"^\(\s*(" + _NUMBER + r")\s*,\s*(" + _NUMBER + r")\s*\)$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def list_literal_ok(c: Column | str) -> Column:
    """True when the literal parses, NULL when it is NULL."""
    return col_(c).rlike(LIST_LITERAL)


def parse_list_literal(c: Column | str) -> Column:
    """``"['a', 'b']"`` -> ``array('a', 'b')``; NULL for NULL or a malformed literal.

    Elements keep their order, case, inner spaces and repeats.
    """
    c = col_(c)
    return F.when(c.rlike(LIST_LITERAL), F.regexp_extract_all(c, F.lit("'([^']*)'"), 1))


def point_literal_ok(c: Column | str) -> Column:
    return col_(c).rlike(POINT_LITERAL)


def parse_point_part(c: Column | str, part: int) -> Column:
    """Latitude (part 1) or longitude (part 2) of ``"(lat, lon)"``; NULL when malformed."""
    c = col_(c)
    return F.when(c.rlike(POINT_LITERAL), F.regexp_extract(c, POINT_LITERAL, part).cast("double"))


def split_whitespace(c: Column | str) -> Column:
    """Tokens at runs of any white space, with no empty tokens (``str.split()``)."""
    return F.regexp_extract_all(col_(c), F.lit(NON_SPACE), 0)


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, tabs and newlines included."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def words2(c: Column | str) -> Column:
    """Lower-cased words of two or more word characters, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(col_(c)), F.lit(WORD_2PLUS), 0)


def hashtags(c: Column | str) -> Column:
    """Text after '#' of every hashtag in the column, case kept."""
    return F.regexp_extract_all(col_(c), F.lit(HASHTAG), 1)
