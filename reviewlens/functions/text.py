"""White space, identity and token expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation (higher-order functions run interpreted, but in the JVM).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space property: TAB..CR, NEXT LINE and the separators
# (space, no-break space, ideographic space, line and paragraph separator...).
WHITE_SPACE_CLASS = r"[\x{09}-\x{0D}\x{85}\p{Z}]"
# The same without line feed and space, character by character, which is faster to search.
_OTHER_SPACE = r"[\x{09}\x{0B}-\x{0D}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
# All characters of the class. Trimming them looks only at a string's ends, a pattern at all of it.
WHITE_SPACE = "\t\n\v\f\r \u0085\u00a0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# A token is a maximal run of Unicode letters or digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Sentence ends for aspect extraction.
SENTENCE_END_PATTERN = r"[.!?\n]"

# Author values that mark an unknown reviewer.
INVALID_AUTHORS = ("", "/undefined", "null")


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def usable_identity(author: Column | str, hotel: Column | str) -> Column:
    """True when an already trimmed author and hotel key identify a review."""
    a, h = _col(author), _col(hotel)
    return (a.isNotNull() & ~a.isin(*INVALID_AUTHORS) & h.isNotNull() & (h != ""))


def usable_rating(c: Column | str) -> Column:
    """A rating that is neither NULL nor NaN."""
    r = _col(c)
    return r.isNotNull() & ~F.isnan(r)


def clip_rating(c: Column | str, low: float = 1.0, high: float = 5.0) -> Column:
    """Clip into [low, high]; apply after dropping unusable ratings."""
    return F.least(F.greatest(_col(c), F.lit(low)), F.lit(high))


def code_points(c: Column | str) -> Column:
    """Length in code points of the trimmed value, 0 for NULL or blank."""
    return F.length(F.coalesce(strip_ws(c), F.lit(""))).cast("long")


def tokens(c: Column | str) -> Column:
    """Letter/digit runs of the lower-cased string; NULL gives an empty array."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(c), F.lit(""))),
                                F.lit(TOKEN_PATTERN), 0)


def raw_tokens(c: Column | str) -> Column:
    """Letter/digit runs of the string as written, each then lower-cased."""
    runs = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(TOKEN_PATTERN), 0)
    return F.transform(runs, lambda t: F.lower(t))


def _unless_ascii(c: Column, otherwise: Column) -> Column:
    """``c`` itself if all its characters are ASCII, which ``word_arrays`` replaces for
    whole batches much faster than patterns do."""
    return F.when(F.is_valid_utf8(c) & (F.octet_length(c) == F.length(c)), c).otherwise(otherwise)


def spaced_tokens(c: Column | str) -> Column:
    """The ``tokens`` of the string in one string, with spaces between them; ASCII texts
    as they are."""
    text = F.coalesce(_col(c), F.lit(""))
    return _unless_ascii(text, F.regexp_replace(F.lower(text), r"[^\p{L}\p{N} ]+", " "))


def sentence_lines(c: Column | str) -> Column:
    """The string with each sentence on a line of its own, and its ``raw_tokens`` parted
    by spaces (for white space) and hyphens (for all else); ASCII texts as they are."""
    text = F.coalesce(_col(c), F.lit(""))
    lines = F.regexp_replace(text, f"{SENTENCE_END_PATTERN}+", "\n")
    spaced = F.regexp_replace(lines, _OTHER_SPACE, " ")
    return _unless_ascii(text, F.lower(F.regexp_replace(spaced, r"[^\p{L}\p{N}\n ]+", "-")))


def written_tokens(c: Column | str) -> Column:
    """Letter/digit runs as written, joined across a single apostrophe between
    them; a curved apostrophe counts as a straight one."""
    return F.regexp_extract_all(F.translate(F.coalesce(_col(c), F.lit("")), "\u2019", "'"), F.lit(rf"{TOKEN_PATTERN}(?:'{TOKEN_PATTERN})*"), 0)


def spaced_written_tokens(c: Column | str) -> Column:
    """The ``written_tokens`` of the string in one string, with spaces between them."""
    runs = F.regexp_replace(F.replace(F.coalesce(_col(c), F.lit("")), F.lit("\u2019"), F.lit("'")), r"[^\p{L}\p{N}' ]+", " ")
    return F.regexp_replace(runs, r"'(?:(?<![\p{L}\p{N}]')|(?![\p{L}\p{N}]))", " ")


def is_blank(c: Column) -> Column:
    return c.rlike(f"^{WHITE_SPACE_CLASS}*$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
