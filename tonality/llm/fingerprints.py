"""Document fingerprints from prefix polynomial hashes.

With the code points c[0], c[1], ... of a text, the prefix hash at i is

    H(i) = c[0]*B^0 + c[1]*B^1 + ... + c[i-1]*B^(i-1)   (mod P)

kept for two bases at once.  The array of all prefix hashes answers in constant
time whether any two spans are equal, and finds the longest common extension of
two places by binary search, because equality of prefixes is monotone.

A fingerprint keeps the hashes of the prefixes and suffixes whose lengths lie on
one fixed grid, each step about an eighth longer than the last.  The grid is the
same for all texts, so two fingerprints tell how far their texts agree from
either end.

It also keeps hashes of spans.  A text is cut wherever the few characters before a place
have a hash of a certain form, so equal passages are cut into equal spans, wherever they
stand.  Of many spans, those with the least hashes stay, which are the same choice in
every text.  They tell how much two texts have in common away from their ends.  The size
of a fingerprint grows only with the logarithm of the length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm.common import DOCUMENTS, shuffle_partitions
from tonality.sources.tables import read_table

PRIME = (1 << 31) - 1
BASES = (1_000_003, 1_103_515_245)
GRID_STEP = 8  # each grid length is 1/8 longer than the one before
CHUNKS_PER_PARTITION = 4
CUT_CHARS = 6  # characters that decide whether a span ends after them
SPAN_CHARS = 24  # mean length of a span
SPANS = 128  # spans kept in a fingerprint
WINDOW = 32  # shortest run of characters that counts as shared away from the ends


class PrefixHashes:
    """Prefix hash arrays of one text."""

    powers = [np.ones(1, dtype=np.int64) for _ in BASES]
    inverses = np.ones(1, dtype=np.int64)  # of the first base's powers

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64) + 1
        self.length = len(codes)
        self.sums = []
        for b, base in enumerate(BASES):
            sums = np.zeros(self.length + 1, dtype=np.int64)
            np.cumsum(codes * self._powers(b, base, self.length)[:self.length] % PRIME, out=sums[1:])
            self.sums.append(sums % PRIME)

    @classmethod
    def _powers(cls, b: int, base: int, length: int) -> np.ndarray:
        known = cls.powers[b]
        while len(known) < length:
            known = np.concatenate([known, known * pow(base, len(known), PRIME) % PRIME])
        cls.powers[b] = known
        return known

    @classmethod
    def _inverses(cls, length: int) -> np.ndarray:
        known = cls.inverses
        while len(known) < length:
            known = np.concatenate([known, known * pow(BASES[0], -len(known), PRIME) % PRIME])
        cls.inverses = known
        return known

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of many spans in the first base."""
        sums = self.sums[0]
        return (sums[ends] - sums[starts]) % PRIME * self._inverses(self.length + 1)[starts] % PRIME

    def content_spans(self) -> np.ndarray:
        """Hashes of the spans between places chosen by the text itself."""
        at = np.arange(max(0, self.length - CUT_CHARS))
        cuts = at[_scattered(self.spans(at, at + CUT_CHARS)) % SPAN_CHARS == 0] + CUT_CHARS
        edges = np.concatenate([[0], cuts, [self.length]])
        return _scattered(self.spans(edges[:-1], edges[1:]))

    def span(self, start: int, end: int) -> tuple[int, ...]:
        """Hash of text[start:end], the same wherever that span stands."""
        return tuple(int(s[end] - s[start]) * pow(base, -start, PRIME) % PRIME
                     for s, base in zip(self.sums, BASES))

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest common run from ``start`` here and ``other_start`` there."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def windows(self, longest: int) -> np.ndarray:
        """Hashes of all spans of WINDOW characters, comparable for texts of up to ``longest``."""
        count = max(0, self.length - WINDOW + 1)
        raised = self._powers(0, BASES[0], longest + 1)[longest - np.arange(count)]
        return (self.sums[0][WINDOW:] - self.sums[0][:count]) % PRIME * raised % PRIME


def _scattered(hashes: np.ndarray) -> np.ndarray:
    # Short spans have small hashes; this spreads them evenly over 32 bits, each value to another.
    hashes = hashes * 0x9E3779B1 & 0xFFFFFFFF
    return (hashes ^ hashes >> 15) * 0x85EBCA6B & 0xFFFFFFFF


@cache
def _grid_until(steps: int) -> np.ndarray:
    out = [1]
    while len(out) < steps:
        out.append(out[-1] + max(1, out[-1] // GRID_STEP))
    return np.array(out)


def grid(length: int) -> np.ndarray:
    """Grid lengths below ``length``."""
    steps = 64
    while _grid_until(steps)[-1] < length:
        steps *= 2
    lengths = _grid_until(steps)
    return lengths[:np.searchsorted(lengths, length)]


def _hexadecimal(hashes: np.ndarray) -> str:
    return hashes.astype(">u4").tobytes().hex()


def _numbers(text: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(text), dtype=">u4")


def fingerprint(text: str | PrefixHashes) -> str:
    """``length:prefix hashes:suffix hashes:span hashes`` in hexadecimal, eight digits for each hash.

    The last prefix hash is that of the whole text and has sixteen digits.
    """
    hashes = PrefixHashes(text) if isinstance(text, str) else text
    n = hashes.length
    lengths = grid(n)
    whole = "".join(f"{int(s[n]):08x}" for s in hashes.sums)
    ends = hashes.spans(n - lengths, np.full(len(lengths), n))
    spans = np.unique(hashes.content_spans())[:SPANS] if n else np.empty(0)
    return f"{n:x}:{_hexadecimal(hashes.sums[0][lengths])}{whole}:{_hexadecimal(ends)}:{_hexadecimal(spans)}"


def likeness(left: str, right: str) -> float:
    """Share of the longer text that two fingerprints show to be common.

    1 for equal texts (two empty ones included).  Otherwise the greater of two figures:
    the longest common grid prefix and suffix, and the part that lies in common spans.
    The latter is exact for texts with few spans and estimated from 128 spans for others.
    """
    if left == right:
        return 1.0
    (n, starts, ends, spans), (m, other_starts, other_ends, other_spans) = left.split(":"), right.split(":")
    n, m = int(n, 16), int(m, 16)
    lengths = grid(min(n, m))

    def common(a: str, b: str) -> int:
        # Prefixes are equal up to one place of the grid and differ from there on.
        size = 8 * len(lengths)
        agree = _numbers(a[:size]) == _numbers(b[:size])
        last = len(agree) if agree.all() else int(agree.argmin())
        return int(lengths[last - 1]) if last else 0

    at_ends = common(starts, other_starts) + common(ends, other_ends)
    ours, theirs = _numbers(spans), _numbers(other_spans)
    least = np.union1d(ours, theirs)[:SPANS]
    share = len(np.intersect1d(np.intersect1d(ours, theirs, True), least, True)) / len(least) if len(least) else 0.0
    in_spans = share * (n + m) / (1 + share)
    return min(max(at_ends, in_spans), n, m) / max(n, m)


def shared_part(left: PrefixHashes, right: PrefixHashes) -> float:
    """Share of the longer text that stands in common runs, wherever they are.

    Each run is followed to its end; the next starts at the first window after it
    that the other text has too.
    """
    longest = max(left.length, right.length)
    if min(left.length, right.length) < WINDOW:
        return 0.0
    ours, theirs = left.windows(longest), right.windows(longest)
    order = np.argsort(theirs, kind="stable")
    ranked = theirs[order]
    first = np.searchsorted(ranked, ours)
    known = np.flatnonzero(ranked[np.minimum(first, len(ranked) - 1)] == ours)
    covered = np.zeros(right.length, dtype=bool)
    total = at = follows = 0
    while (k := np.searchsorted(known, at)) < len(known):
        at = int(known[k])
        places = order[first[at]:np.searchsorted(ranked, ours[at], "right")]
        there = int(places[np.searchsorted(places, follows) % len(places)])
        length = left.common_extension(at, right, there)
        covered[there:there + length] = True
        total, at, follows = total + length, at + max(length, 1), there + length
    return min(total, int(covered.sum())) / longest


def with_next_text(documents: DataFrame) -> DataFrame:
    """Documents in chunks, sorted so that each row is followed by the next in id order.

    Chunks are ranges of doc_id cut at ids that occur.  The first document of
    each chunk is repeated at the end of the chunk before (``extra`` is true),
    and the first of all after the last of all, so a task that reads a chunk in
    order sees every document's successor while texts are shuffled only once.
    """
    spark = documents.sparkSession
    chunks = CHUNKS_PER_PARTITION * shuffle_partitions(spark)
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cuts = documents.agg(F.percentile_approx("doc_id", [i / chunks for i in range(chunks)], 10 * chunks)
                         .alias("cuts"), F.min("doc_id").alias("least")).first()
    bounds = sorted({cuts["least"], *(cuts["cuts"] or [])} - {None})
    if not bounds:
        return documents.select("*", F.lit(0).alias("chunk"), F.lit(False).alias("extra"))
    edges = F.lit(bounds)
    # Ids below the first cut do not occur; a null id counts as the least.
    own = F.greatest(F.size(F.filter(edges, lambda e: e <= F.col("doc_id"))) - 1, F.lit(0))
    before = F.pmod(F.col("chunk") - 1, F.lit(len(bounds)))
    places = F.when(F.array_contains(edges, F.col("doc_id")),
                    F.array(F.struct(F.col("chunk"), F.lit(False).alias("extra")),
                            F.struct(before.alias("chunk"), F.lit(True).alias("extra")))) \
        .otherwise(F.array(F.struct(F.col("chunk"), F.lit(False).alias("extra"))))
    return (documents.withColumn("chunk", own).select("doc_id", "text", F.inline(places))
            .repartition(shuffle_partitions(spark), "chunk")
            .sortWithinPartitions("chunk", "extra", "doc_id", "text"))


FINGERPRINT_SCHEMA = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                      "edited_fingerprint string, near_edited double, near_next double")


def _fingerprint_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def row(doc_id, text: str, print_: str, next_text: str, next_print: str) -> tuple:
        cut = len(text) // 4
        edited = text[:len(text) - cut] + next_text[:cut]
        edited_print = fingerprint(edited)
        return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), print_,
                edited_print, likeness(print_, edited_print), likeness(print_, next_print))

    waiting = None
    for batch in batches:
        rows = []
        for doc_id, text, chunk, extra in zip(batch["doc_id"], batch["text"], batch["chunk"], batch["extra"]):
            print_ = fingerprint(text)
            if waiting and waiting[0] == chunk:
                rows.append(row(*waiting[1:], text, print_))
            waiting = None if extra else (chunk, doc_id, text, print_)
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in FINGERPRINT_SCHEMA.split(", ")])


def fingerprint_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint each text and a copy whose last quarter comes from the next document.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Null text counts
    as empty.  The next document is the one with the next greater doc_id, and
    the first one for the last.  Rows that share a doc_id follow each other in
    text order.  A lone document is its own successor.  An empty table gives an
    empty result.
    """
    return with_next_text(documents).mapInPandas(_fingerprint_rows, FINGERPRINT_SCHEMA)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited copy and to the next document."""
    return fingerprint_with_edits(read_table(spark, data_dir, DOCUMENTS))
