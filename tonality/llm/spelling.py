"""Spelling variants: words of a corpus that are one letter apart, grouped under their usual form.

Two words are near if one insertion, deletion or replacement of a letter turns one
into the other.  One edit leaves a half of the shorter word as it is, so near words meet
in a block of words that begin or end with the same half.

Inside a block the words are held as bit sets: for each place and letter, the set of the
words that have this letter there.  A word is compared with all others at once, letter by
letter: one set follows the words that agree so far, the other those with one error.  For
a word that is one letter longer, the second set reads the places shifted by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonality.llm.common import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_COUNT = 3
# A word's usual form occurs at least this many times as often.
FORM_FACTOR = 2
# Words of a block that share one bit set; larger blocks are compared set by set.
SET_WORDS = 8192
PAIR_SCHEMA = "word string, n bigint, near string, near_n bigint"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(documents: DataFrame, text: str = "text", word: str = "word") -> DataFrame:
    """One row for each run of letters in ``text``, with A-Z in lower case; other columns are kept.

    Null and empty texts give no rows.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c not in (text, word)]
    runs = F.regexp_extract_all(F.translate(F.col(text), _CAPITALS, _SMALL), F.lit(LETTERS), F.lit(0))
    return documents.select(*others, F.explode(runs).alias(word))


def count_words(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of all words that are long and frequent enough."""
    return (words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


class WordSets:
    """The words of equal length in a block, as one bit set for each place and letter."""

    def __init__(self, words: list[str]):
        self.length = len(words[0])
        self.all = (1 << len(words)) - 1
        self.having: list[dict[str, int]] = [{} for _ in range(self.length)]
        for i, word in enumerate(words):
            for sets, letter in zip(self.having, word):
                sets[letter] = sets.get(letter, 0) | 1 << i

    def near(self, word: str, skip: int = 0) -> int:
        """The set of words one edit from ``word``, which is as long or one letter longer.

        With ``skip``, words that agree with it in their first ``skip`` letters are left out.
        """
        longer = len(word) > self.length
        agree, one_error, skipped = self.all, 0, 0
        for i, letter in enumerate(word):
            here = self.having[i].get(letter, 0) if i < self.length else 0
            if longer:
                # One letter of the word has no partner: the rest stands one place earlier.
                one_error = (one_error & self.having[i - 1].get(letter, 0) if i else 0) | agree
            else:
                one_error = one_error & here | agree & ~here
            agree &= here
            if i + 1 == skip:
                skipped = agree
            if not agree | one_error:
                return 0
        return one_error & ~skipped


def _members(found: int) -> Iterator[int]:
    while found:
        last = found & -found
        yield last.bit_length() - 1
        found ^= last


def _near_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Rows come sorted by block; the words of the set lie before those that are only compared.
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    names = [c.split()[0] for c in PAIR_SCHEMA.split(", ")]
    found: list[tuple] = []
    for (size, at_end, _, _), block in groupby(rows(), itemgetter(0, 1, 2, 3)):
        members, sets = [], None
        for _, _, _, _, role, word, n in block:
            if role == 0:
                members.append((word, n))
                continue
            if not members:
                break
            sets = sets or WordSets([m[0] for m in members])
            for i in _members(sets.near(word, size // 2 if at_end else 0)):
                near, near_n = members[i]
                found.append((word, n, near, near_n))
                if len(word) > size:
                    found.append((near, near_n, word, n))
        if len(found) >= SET_WORDS:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names)
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names)


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n, near, near_n): each word of (word, n) with each of its near words.

    Words are distinct and have two letters or more.
    """
    length = F.length("word")

    def place(size, at_end: bool):
        half = F.floor(size / 2).cast("int")
        part = F.right("word", size - half) if at_end else F.left("word", half)
        return F.struct(size.alias("size"), F.lit(at_end).alias("at_end"), part.alias("part"))

    # A word belongs to the blocks of its own length and is compared in those of words one letter shorter.
    blocks = (counts.select("word", "n", F.explode(F.array(*[
        place(length - shorter, at_end) for shorter in (0, 1) for at_end in (False, True)])).alias("block"))
        .select("word", "n", "block.*"))
    own = F.length("word") == F.col("size")
    block = Window.partitionBy("size", "at_end", "part")
    sets = F.ceil(F.col("members") / SET_WORDS).cast("int")
    compared = F.transform(F.sequence(F.lit(0), sets - 1), lambda s: F.struct(s.alias("set_no"), F.lit(1).alias("role")))
    member = F.array(F.struct(F.pmod(F.hash("word"), sets).alias("set_no"), F.lit(0).alias("role")))
    rows = (blocks.withColumn("members", F.count_if(own).over(block)).withColumn("words", F.count(F.lit(1)).over(block))
            .where("members > 0 and words > 1")
            .select("size", "at_end", "part", "word", "n",
                    F.inline(F.when(own, F.concat(member, compared)).otherwise(compared))))
    key = ["size", "at_end", "part", "set_no"]
    return (rows.select(*key, "role", "word", "n").repartition(*key).sortWithinPartitions(*key, "role")
            .mapInArrow(_near_in_blocks, PAIR_SCHEMA))


def final_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the links of (word, form) end.

    Each round doubles the length of the links.  A form is more frequent than its
    word, so there are no loops, and few rounds.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "form-links")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further.hint("merge"), "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                       "form-links")
        moved = links.where("moved")
        links = links.drop("moved")
        if moved.isEmpty():
            return links


def group_variants(words: DataFrame, word: str = "word", least_letters: int = LEAST_LETTERS,
                   least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n, n_near, form, form_n, root) of each distinct word of a table with one row for each occurrence.

    Words with fewer than ``least_letters`` letters or ``least_count`` occurrences are
    left out, null ones too.  ``form`` is the most frequent near word (ties: the first
    in code-point order) if it occurs at least twice as often, otherwise null.  ``root``
    is where the forms end, the word itself if it has none.  Other columns are ignored.
    An empty table gives an empty result.
    """
    counts = stored(count_words(words.select(F.col(f"`{word}`").alias("word")), least_letters, least_count), "word-counts")
    alone = counts.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("bigint").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("rank"), "near", "near_n")))
    usual = F.col("best.near_n") >= FORM_FACTOR * F.col("n")
    grouped = stored(
        near_words(counts).unionByName(alone).groupBy("word", "n").agg(F.count("near").alias("n_near"), best.alias("best"))
        .select("word", "n", "n_near", F.when(usual, F.col("best.near")).alias("form"),
                F.when(usual, F.col("best.near_n")).alias("form_n")), "word-forms")
    roots = final_forms(grouped.where("form is not null"))
    return grouped.join(roots.hint("merge"), "word", "left").withColumn("root", F.coalesce("root", "word"))
