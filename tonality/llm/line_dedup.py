"""Delete passages that a document copied from an earlier one.

Documents overlap where they share a rare line: here a line, or a run of short
lines, of at least :data:`PASSAGE_WORDS` words, which texts share only by copying.
Each such anchor ties a later document to the first document that has it, so the
number of pairs stays below the number of anchors however often a passage was
copied.  Each pair is aligned by patience diff, and the aligned common blocks are
deleted from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm.common import DOCUMENTS, stored, unused
from tonality.sources.tables import read_table

PASSAGE_WORDS = 50


def anchors(lines: list[int], words: list[int], least: int = PASSAGE_WORDS) -> list[tuple[int, int]]:
    """(start, end) of the shortest run of lines from each start with ``least`` words."""
    runs, end, held = [], 0, 0
    for start in range(len(lines)):
        while end < len(lines) and held < least:
            held += words[end]
            end += 1
        if held < least:
            break
        if words[start]:
            runs.append((start, end))
        held -= words[start]
    return runs


def patience(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest run of pairs that rise on both sides; the first sides rise already."""
    piles: list[int] = []
    tops: list[int] = []
    before = [-1] * len(pairs)
    for k, (_, there) in enumerate(pairs):
        pile = bisect_left(tops, there)
        before[k] = piles[pile - 1] if pile else -1
        if pile == len(piles):
            piles.append(k)
            tops.append(there)
        else:
            piles[pile], tops[pile] = k, there
    out, k = [], piles[-1] if piles else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def copied_lines(lines: list[int], words: list[int], source: list[int], source_words: list[int],
                 least: int = PASSAGE_WORDS) -> set[int]:
    """Positions of ``lines`` in blocks of at least ``least`` words that ``source`` has too.

    A diff keeps the order of both texts, so blocks that changed places are found
    by aligning what is left again, until no anchor is shared.
    """
    gone: set[int] = set()
    theirs: dict[tuple[int, ...], list[int]] = {}
    for start, end in anchors(source, source_words, least):
        theirs.setdefault(tuple(source[start:end]), []).append(start)
    ours = [(start, tuple(lines[start:end])) for start, end in anchors(lines, words, least)]
    while True:
        # The n-th use of an anchor here is matched with its n-th use there.
        used: dict[tuple[int, ...], int] = {}
        pairs = []
        ours = [(start, run) for start, run in ours if run in theirs and gone.isdisjoint(range(start, start + len(run)))]
        for start, run in ours:
            turn = used.get(run, 0)
            used[run] = turn + 1
            if turn < len(theirs[run]):
                pairs.append((start, theirs[run][turn]))
        if not pairs:
            return gone
        for here, there in patience(pairs):
            while here < len(lines) and there < len(source) and lines[here] == source[there]:
                gone.add(here)
                here, there = here + 1, there + 1


def _outline(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # Hash and word count of each line, and the hash of each anchor.
    for batch in batches:
        lines, words, marks = [], [], []
        for text in batch.pop("text"):
            parts = [line.split() for line in text.split("\n")]
            hashes = [xxhash.xxh64_intdigest(" ".join(part)) - (1 << 63) for part in parts]
            counts = [len(part) for part in parts]
            lines.append(hashes)
            words.append(counts)
            marks.append(sorted({xxhash.xxh64_intdigest(repr(hashes[a:b])) - (1 << 63)
                                 for a, b in anchors(hashes, counts)}))
        yield batch.assign(lines=lines, words=words, anchors=marks)


def _copied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch[["doc_id", "digest"]].assign(copied=[
            sorted(copied_lines(*(values.tolist() for values in row)))
            for row in zip(batch["lines"], batch["words"], batch["source_lines"], batch["source_words"])])


def remove_copied_passages(documents: DataFrame) -> DataFrame:
    """The documents without passages of 50 words or more that an earlier document has.

    Needs ``doc_id``, which sets the order, and ``text``; all columns are kept.  The
    first document with a passage keeps it, and a line repeated within one
    document stays.  Lines are compared without regard to white space.  Null and
    empty texts stay as they are; a document copied whole is left with empty
    text.  Repeated rows stay repeated and are changed alike.  An empty table
    gives an empty table.
    """
    key, copied = unused(documents, "key", "copied")
    text = F.coalesce("text", F.lit(""))
    outlines = stored(
        documents.select("doc_id", F.xxhash64(text).alias("digest"), text.alias("text"))
        .mapInPandas(_outline, "doc_id bigint, digest bigint, lines array<bigint>, words array<int>, "
                               "anchors array<bigint>")
        .where(F.size("anchors") > 0).select(F.struct("doc_id", "digest").alias("doc"), "lines", "words", "anchors")
        .dropDuplicates(["doc"]), "line-outlines")
    uses = outlines.select("doc", F.explode("anchors").alias("anchor"))
    firsts = stored(uses.groupBy("anchor").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
                    .where("first <> last").select("anchor", "first"), "line-anchors")
    pairs = stored(uses.join(firsts, "anchor").where("doc <> first").select("doc", "first").distinct(), "line-pairs")

    sources = outlines.select(F.col("doc").alias("first"), F.col("lines").alias("source_lines"),
                              F.col("words").alias("source_words"))
    found = (stored(pairs.join(sources, "first").drop("first"), "line-sources")
             .join(outlines.select("doc", "lines", "words"), "doc").select("doc.*", "*").drop("doc")
             .mapInPandas(_copied, "doc_id bigint, digest bigint, copied array<int>")
             .groupBy(F.struct("doc_id", "digest").alias(key))
             .agg(F.array_distinct(F.flatten(F.collect_list("copied"))).alias(copied)))

    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(copied, i)), "\n")
    columns = [F.when(F.col(copied).isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text"
               else F.col(f"`{c}`") for c in documents.columns]
    # A merge join is asked for, so that the plan doesn't change with the number of copies.
    return (documents.withColumn(key, F.struct("doc_id", F.xxhash64(text).alias("digest")))
            .join(stored(found, "line-copies").hint("merge"), key, "left").select(*columns))


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages copied from earlier ones."""
    return remove_copied_passages(read_table(spark, data_dir, DOCUMENTS))
