"""Column expressions for cleaning and tokenizing text.

All of these are built-in Spark SQL expressions (Java regular expressions run
inside whole-stage code generation); nothing here calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Links: a scheme, then slashes or backslashes, then URL characters.  The
# character class deliberately stops at '?' so a query string survives as text.
URL_PATTERN = r"(?i)(?:https?|ftp|gopher|telnet|file|unsure):(?://|\\)+[\w#$%&+,./:;<=@\\~-]*"
# @mentions, which may start inside a word and swallow commas and dots.
MENTION_PATTERN = r"@[\w#$%&+,./:;<=@\\~-]*"
# Everything that is not an ASCII letter, digit or space.  Java takes seven times as long for the same set
# written as [^A-Za-z0-9 ].
SPECIAL_PATTERN = r"(?! )[\W_]"
# Line breaks and tabs, turned into spaces before cleaning.
LINE_BREAK_PATTERN = r"[\t\r\n]"
# Word-boundary tokens: runs of letters, digits and underscores, or runs of
# other visible characters (which may hold inner blanks but no line break).
BOUNDARY_PATTERN = (r"[\p{L}\p{Nd}_]+"
                    r"|[^\p{L}\p{Nd}_\s](?:[^\p{L}\p{Nd}_\r\n]*[^\p{L}\p{Nd}_\s])?")
# Words of free text for valence lookup: letter/digit runs joined by single
# inner hyphens or apostrophes ("can't", "well-known").  Possessive, so that a
# text of thousands of joined parts needs no deep recursion.
LEXICON_WORD_PATTERN = r"[\p{L}\p{Nd}]++(?:['-][\p{L}\p{Nd}]++)*+"
# An account or hashtag: its sign with the letters, digits and underscores after it.
TARGET_PATTERN = r"[@#][\p{L}\p{Nd}_]+"
# White space at either end of a string.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_links(text) -> Column:
    """Delete links, in one left-to-right pass."""
    return F.regexp_replace(F.regexp_replace(_col(text), LINE_BREAK_PATTERN, " "), URL_PATTERN, "")


def strip_links_and_mentions(text) -> Column:
    """Delete links, then @mentions (one left-to-right pass per pattern)."""
    return F.regexp_replace(strip_links(text), MENTION_PATTERN, "")


def mentioned_targets(text) -> Column:
    """Distinct @accounts and #hashtags of a text, lower-cased; a hashtag needs a letter.  Null text has none."""
    found = F.regexp_extract_all(strip_links(text), F.lit(TARGET_PATTERN), 0)
    named = F.filter(found, lambda t: t.startswith("@") | t.rlike(r"\p{L}"))
    return F.array_distinct(F.transform(named, F.lower))


def clean_text(text) -> Column:
    """Tweet cleaning: links and mentions out, then all but ASCII letters,
    digits and spaces; outer spaces trimmed, inner runs kept, case kept.

    Null stays null.  Cleaning is idempotent and its output is ASCII.
    """
    t = F.regexp_replace(strip_links_and_mentions(text), SPECIAL_PATTERN, "")
    return F.trim(t)


def space_tokens(cleaned) -> Column:
    """Array of the non-empty pieces of ``cleaned`` split at single spaces."""
    return F.filter(F.split(_col(cleaned), " "), lambda x: x != "")


def boundary_tokens(text) -> Column:
    """Array of word and punctuation-run tokens of raw text."""
    return F.regexp_extract_all(_col(text), F.lit(BOUNDARY_PATTERN), 0)


def lexicon_words(text) -> Column:
    """Distinct lower-cased words of free text, after links and mentions go."""
    words = F.regexp_extract_all(strip_links_and_mentions(text), F.lit(LEXICON_WORD_PATTERN), 0)
    return F.array_distinct(F.transform(words, lambda w: F.lower(w)))


def trim_white(c) -> Column:
    """Remove white space (not only blanks) at both ends."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")
