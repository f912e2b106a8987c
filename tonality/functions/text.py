"""Text preparation as Spark Column expressions.

Every function maps Columns to a Column, so the work stays inside the JVM
(regex and higher-order functions, no Python UDF) and a whole preparation
chain is one narrow projection that needs no shuffle.

Cleaning follows the project's rule: lower-case, delete URLs and @mentions,
delete digits, delete everything that is not an ASCII letter or whitespace,
then collapse whitespace.  Characters are deleted, not replaced by spaces, so
``DPR/LPR`` becomes ``dprlpr`` and ``&amp;`` becomes ``amp``.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace: tab through carriage return, U+001C to U+0020, U+0085 and every
# Unicode space separator (so the no-break space U+00A0 separates words).
WHITESPACE = r"[\t-\r\x1c-\x20\x85\p{Zs}]"
NON_WHITESPACE = r"[^\t-\r\x1c-\x20\x85\p{Zs}]"
# Word characters of a mention: Unicode letters, Unicode digits, underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"

# A URL is "http" or "www" with at least one more character, up to the next
# whitespace; a mention is "@" followed by word characters.  No word boundary is required,
# so "awwww" keeps only its first letter.
URL_OR_MENTION = rf"http{NON_WHITESPACE}+|www{NON_WHITESPACE}+|@{WORD_CHAR}+"
DECIMAL_DIGIT = r"\p{Nd}"
NOT_LETTER_OR_SPACE = r"[^a-zA-Z\t-\r\x1c-\x20\x85\p{Zs}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_missing(c: Column | str, value: str = "") -> Column:
    """Null text becomes ``value`` (the empty string by default)."""
    return F.coalesce(_col(c), F.lit(value))


def lower_case(c: Column | str) -> Column:
    """Unicode lower case; null stays null."""
    return F.lower(_col(c))


def strip_urls_mentions(c: Column | str) -> Column:
    """Delete URLs and @mentions (apply to lower-cased text)."""
    return F.regexp_replace(_col(c), URL_OR_MENTION, "")


def strip_digits(c: Column | str) -> Column:
    """Delete every Unicode decimal digit."""
    return F.regexp_replace(_col(c), DECIMAL_DIGIT, "")


def strip_non_letters(c: Column | str) -> Column:
    """Keep only ASCII letters and whitespace; case is kept."""
    return F.regexp_replace(_col(c), NOT_LETTER_OR_SPACE, "")


def collapse_whitespace(c: Column | str) -> Column:
    """Replace each whitespace run by one space and trim the ends."""
    collapsed = F.regexp_replace(_col(c), WHITESPACE + "+", " ")
    return F.trim(collapsed)


def clean_text(c: Column | str) -> Column:
    """The full cleaning chain; null text is treated as empty.

    The result holds only ``a-z`` and single spaces with no leading or
    trailing space, and may be empty.
    """
    text = lower_case(fill_missing(c))
    text = strip_urls_mentions(text)
    text = strip_digits(text)
    text = strip_non_letters(text)
    return collapse_whitespace(text)


def tokenize(cleaned: Column | str) -> Column:
    """Split cleaned text at spaces; never null and never holding ``""``."""
    return F.filter(F.split(F.coalesce(_col(cleaned), F.lit("")), " "), lambda t: t != "")


def split_tokens(tokens_text: Column | str) -> Column:
    """Stored space-joined tokens back to a list, empty pieces dropped."""
    return F.filter(F.split(_col(tokens_text), " "), lambda t: t != "")


def remove_stop_words(tokens: Column | str, stop_words: Iterable[str]) -> Column:
    """Drop tokens equal to a stop word, keeping order and repeats.

    ``isin`` over literals is planned as a hash-set lookup, so the cost per
    token does not grow with the list.  ``array_except`` is not used because
    it would also remove repeated tokens.
    """
    stop = sorted(set(stop_words))
    if not stop:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~t.isin(stop))


def literal_lookup(values: Mapping[str, object], value_type: str) -> Callable[[Column], Column]:
    """A function from a word to its value in ``values``, or null.

    Spark searches a literal map from end to end.  The entries are therefore dealt
    into many small maps by a checksum of the word, so that a look-up costs the
    same however many words there are.
    """
    buckets: list[dict[str, object]] = [{} for _ in range(1 << (len(values) // 2).bit_length())]
    for word, value in values.items():
        buckets[zlib.crc32(word.encode()) % len(buckets)][word] = value
    table = F.from_json(F.lit(json.dumps(buckets)), f"array<map<string,{value_type}>>")

    def look_up(word: Column) -> Column:
        return F.try_element_at(F.get(table, (F.crc32(word.cast("binary")) % len(buckets)).cast("int")), word)

    return look_up


def lemmatize(tokens: Column | str, lemmas: dict[str, str]) -> Column:
    """Replace each token listed as a form by its lemma; others pass through."""
    if not lemmas:
        return _col(tokens)
    lemma = literal_lookup(lemmas, "string")
    return F.transform(_col(tokens), lambda t: F.coalesce(lemma(t), t))


def join_tokens(tokens: Column | str) -> Column:
    """Store a token list as one space-joined string (empty list -> "")."""
    return F.array_join(F.coalesce(_col(tokens), F.array().cast("array<string>")), " ")


def normalise_lang(c: Column | str) -> Column:
    """Trim and lower-case a language code; null stays null."""
    return F.lower(F.trim(_col(c)))
