"""Near-duplicate documents by DartMinHash signatures and banding.

A document is a weighted set: its word shingles, each weighing as often as it
occurs.  Darts are thrown at the weight axis of every shingle at random times
that depend on the shingle alone, so two documents are hit by the same darts
where their weights overlap.  Each dart carries a coordinate, and the earliest
dart of each coordinate forms the signature.  Two signatures agree in a
coordinate with a probability equal to the weighted Jaccard similarity.

Only about ``k log k`` darts are needed, however long the document is.  Documents
that agree in a whole band of coordinates meet in a bucket, where all of them are
compared with each other.

A bucket of more than :data:`BLOCK` different texts is dealt into blocks at random.
Texts are compared inside their block first, which joins most of a large group.
What is still apart is then compared across all blocks of the bucket, every pair
of blocks by itself, so no task holds more than two blocks.

Signatures only propose links.  A link counts once the shingles of both texts
have been compared and their weighted Jaccard similarity is high enough.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm.common import DOCUMENTS, stored
from tonality.operators.components import connected_components
from tonality.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At a similarity of 0.8, two documents share a bucket in at least one of the
# 36 bands with a probability of 0.99999.
BANDS = 36
BAND_WIDTH = 6
COORDINATES = BANDS * BAND_WIDTH
# Estimates from 216 coordinates have a standard deviation of 0.027 around a
# similarity of 0.8.  Those far lower are still checked, so that one true link in
# some 10,000 is lost.
MARGIN = 0.1
BLOCK = 256
# Texts are dealt into cells of about this size to be compared in full.
CELL_BYTES = 1 << 20
LEAST_CELLS = 64
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
# Runs of letters and digits; in scripts without spaces, each character is a word.
_SPACELESS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
_WORDS = regex.compile(rf"(?V1)[{_SPACELESS}&&[\p{{L}}\p{{N}}]]|[[\p{{L}}\p{{N}}]--{_SPACELESS}]+")
# Bytes of letters and digits, once words beyond ASCII have been set apart by spaces.
_WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly over all 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordHasher:
    """Hashes all words of a text at once, by polynomial prefix sums over its bytes."""

    def __init__(self) -> None:
        self.powers = np.ones(1, dtype=np.uint64)
        self.inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, length: int) -> None:
        while len(self.powers) < length:
            n = len(self.powers)
            self.powers = np.concatenate([self.powers, self.powers * np.uint64(pow(_BASE, n, 1 << 64))])
            self.inverses = np.concatenate([self.inverses, self.inverses * np.uint64(pow(_BASE_INVERSE, n, 1 << 64))])

    def words(self, text: str) -> np.ndarray:
        text = text.lower()
        if not text.isascii():
            text = " ".join(_WORDS.findall(text))
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        self._grow(len(data) + 1)
        inside = np.concatenate([[False], _WORD_BYTES[data], [False]])
        starts, ends = np.flatnonzero(inside[1:] > inside[:-1]), np.flatnonzero(inside[1:] < inside[:-1])
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts])

    def shingles(self, text: str, size: int = SHINGLE_WORDS) -> np.ndarray:
        """Hashes of all runs of ``size`` words; a shorter text is one shingle, an empty one has none."""
        words = self.words(text)
        size = min(size, len(words)) or 1
        runs = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
        for i in range(size):
            runs = mixed(runs * _MIX + words[i:i + len(runs)])
        return runs


def weight_regions(shingles: np.ndarray) -> np.ndarray:
    """A bag of shingles as a set: one value for each shingle and each time that it occurs."""
    ordered = np.sort(shingles)
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    place = np.arange(len(ordered))
    # A shingle that occurs w times covers the regions 0 to w - 1 of its weight axis.
    region = place - np.maximum.accumulate(np.where(first, place, 0))
    return mixed(ordered + region.astype(np.uint64) * _MIX)


def exact_similarity(regions: np.ndarray, others: np.ndarray) -> float:
    """Weighted Jaccard similarity of two non-empty bags, given as their regions."""
    common = len(np.intersect1d(regions, others, assume_unique=True))
    return common / (len(regions) + len(others) - common)


def dart_signature(shingles: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """Earliest dart of each coordinate for a non-empty bag of shingles."""
    regions = weight_regions(shingles)
    until = coordinates * (np.log(coordinates) + 2) / len(regions)
    while True:
        darts, times = [], []
        seeds, clock = regions, np.zeros(len(regions))
        while len(seeds):
            seeds = mixed(seeds + _MIX)
            clock = clock - np.log((seeds >> np.uint64(11)).astype(np.float64) * 2.0 ** -53 + 2.0 ** -54)
            hit = clock < until
            seeds, clock = seeds[hit], clock[hit]
            darts.append(seeds)
            times.append(clock)
        thrown = mixed(np.concatenate(darts) ^ _MIX)
        latest_first = np.argsort(-np.concatenate(times), kind="stable")
        signature = np.zeros(coordinates, dtype=np.uint64)
        hit = np.zeros(coordinates, dtype=bool)
        at = (thrown % np.uint64(coordinates)).astype(np.int64)[latest_first]
        signature[at] = thrown[latest_first]
        hit[at] = True
        if hit.all():
            return signature
        until *= 2


def sketch_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, digest, buckets, sketch) of each text.

    ``digest`` tells different texts apart, ``buckets`` has a hash of each band,
    and ``sketch`` keeps eight bits of each coordinate.
    """
    bands = np.arange(BANDS, dtype=np.uint64)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            buckets, sketches = [], []
            for text in batch.pop("text"):
                shingles = hasher.shingles(text)
                if len(shingles):
                    signature = dart_signature(shingles)
                    folded = bands
                    for column in signature.reshape(BANDS, BAND_WIDTH).T:
                        folded = mixed(folded * _MIX + column)
                    buckets.append(folded.view(np.int64))
                    sketches.append((signature >> np.uint64(40)).astype(np.uint8).tobytes())
                else:
                    buckets.append([])
                    sketches.append(b"")
            yield batch.assign(buckets=buckets, sketch=sketches)

    text = F.coalesce("text", F.lit(""))
    return (documents.where(F.col("doc_id").isNotNull())
            .select("doc_id", F.md5(text.cast("binary")).alias("digest"), text.alias("text"))
            .mapInPandas(sketch, "doc_id bigint, digest string, buckets array<bigint>, sketch binary"))


def estimated_similarity(sketch: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Similarity of one text to each row of a table of sketches."""
    # Coordinates that differ still agree in eight bits once in 256 times.
    return ((table == sketch).mean(axis=1) * 256 - 1) / 255


def _sketch_table(sketches: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), dtype=np.uint8).reshape(len(sketches), -1)


class Groups:
    """Which of some items have been joined."""

    def __init__(self, items: Iterable[int]):
        self.above = {item: item for item in items}

    def _top(self, item: int) -> int:
        above = self.above
        while above[item] != item:
            above[item] = item = above[above[item]]
        return item

    def apart(self, one: int, other: int) -> bool:
        return self._top(one) != self._top(other)

    def join(self, one: int, other: int) -> None:
        self.above[self._top(one)] = self._top(other)


def closest_links(nodes: list[int], sketches: list[bytes], similarity: float) -> list[tuple[int, int]]:
    """The closest links that join the same nodes as all pairs of similar sketches do."""
    table = _sketch_table(sketches)
    closest, source = np.full(len(nodes), -1.0), np.zeros(len(nodes), dtype=int)
    waiting = np.ones(len(nodes), dtype=bool)
    links, at = [], 0
    for _ in range(len(nodes) - 1):
        waiting[at] = False
        near = estimated_similarity(table[at], table)
        closer = near > closest
        closest[closer], source[closer] = near[closer], at
        at = int(np.where(waiting, closest, -2).argmax())
        if closest[at] >= similarity:
            links.append((nodes[source[at]], nodes[at]))
    return links


def links_between(members: list[dict], similarity: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(node, similar nodes of other classes, their similarity) for each member of the first block.

    ``members`` are those of two blocks, or of one that is compared with itself.
    """
    first = min(m["block"] for m in members)
    others = [m for m in members if m["block"] != first] or members
    table = _sketch_table([m["sketch"] for m in others])
    nodes, classes = (np.array([m[k] for m in others], dtype=np.int64) for k in ("node", "class"))
    for member in members:
        if member["block"] == first:
            apart = np.flatnonzero(classes != member["class"])
            near = estimated_similarity(np.frombuffer(member["sketch"], dtype=np.uint8), table[apart])
            similar = near >= similarity
            if similar.any():
                yield member["node"], nodes[apart[similar]], near[similar]


def links_in_blocks(texts: DataFrame, places: DataFrame, similarity: float) -> DataFrame:
    """Links (left, right) that join similar texts of the same block of a bucket."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = set()
            for members in batch["members"]:
                links.update(closest_links([m["node"] for m in members], [m["sketch"] for m in members], similarity))
            yield pd.DataFrame(sorted(links), columns=["left", "right"])

    block = F.pmod(F.xxhash64("node", "bucket"), F.ceil(F.col("n") / BLOCK))
    return (texts.select("node", "sketch").join(places.withColumn("block", block).hint("merge"), "node")
            .groupBy("bucket", "block").agg(F.collect_list(F.struct("node", "sketch")).alias("members"))
            .select("members").mapInPandas(compare, "left bigint, right bigint").distinct())


def places_apart(places: DataFrame, classes: DataFrame) -> DataFrame:
    """(node, class, bucket, block, pair) for all buckets that hold several classes.

    Every two members of different classes meet in a pair of blocks.  Members of a
    bucket's largest class have blocks of their own, which aren't paired with each
    other, so a few strangers in a large group cost little.
    """
    placed = (places.where("n > 2").join(classes.hint("merge"), "node", "left")
              .select("node", "bucket", F.coalesce("component", "node").alias("class")))
    mixed_buckets = (placed.groupBy("bucket", "class").agg(F.count("*").alias("n"))
                     .groupBy("bucket").agg(F.max(F.struct("n", "class")).alias("largest"), F.sum("n").alias("n"),
                                            F.count("*").alias("classes")).where("classes > 1"))
    rest = F.ceil((F.col("n") - F.col("largest.n")) / BLOCK)
    largest = F.ceil(F.col("largest.n") / BLOCK)
    in_largest = F.col("class") == F.col("largest.class")
    deal = F.xxhash64("node", "bucket")
    return (placed.join(mixed_buckets.hint("merge"), "bucket")
            .select("node", "class", "bucket",
                    F.when(in_largest, rest + F.pmod(deal, largest)).otherwise(F.pmod(deal, rest)).alias("block"),
                    F.when(in_largest, rest).otherwise(rest + largest).alias("partners"))
            .withColumn("partner", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("partners") - 1)))
            .select("node", "class", "bucket", "block",
                    F.array(F.least("block", "partner"), F.greatest("block", "partner")).alias("pair")))


def block_members(texts: DataFrame, apart: DataFrame) -> DataFrame:
    """(bucket, pair, members) of each pair of blocks."""
    return (texts.select("node", "sketch").join(apart.hint("merge"), "node").groupBy("bucket", "pair")
            .agg(F.collect_list(F.struct("node", "class", "block", "sketch")).alias("members")))


def closest_links_across_blocks(texts: DataFrame, apart: DataFrame, similarity: float) -> DataFrame:
    """Links (left, right) of each text to the one of another class that seems most similar to it."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for members in batch["members"]:
                best: dict[int, tuple[float, int]] = {}
                for node, others, near in links_between(members, similarity):
                    for other, value in zip(others.tolist(), near.tolist()):
                        best[node] = max(best.get(node, (0.0, 0)), (value, other))
                        best[other] = max(best.get(other, (0.0, 0)), (value, node))
                yield pd.DataFrame([(node, other, near) for node, (near, other) in best.items()],
                                   columns=["left", "right", "near"])

    links = (block_members(texts, apart).select("members").mapInPandas(compare, "left bigint, right bigint, near double")
             .groupBy("left").agg(F.max(F.struct("near", "right")).alias("to")).select("left", "to.right"))
    return links.select(F.least("left", "right").alias("left"), F.greatest("left", "right").alias("right")).distinct()


def joining_links_across_blocks(texts: DataFrame, apart: DataFrame, regions: DataFrame, least: float,
                                similarity: float) -> DataFrame:
    """Links (left, right) that join all classes with truly similar texts, and no more of them than needed.

    Every pair of texts that seems similar is checked where its two blocks meet.  A pair
    of blocks puts out a link only if its own links don't join the two classes yet, so
    fewer links than texts leave it.
    """
    columns = ["bucket", "pair", "node", "class", "block", "sketch"]

    def with_partners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Only these need their shingles.
        for batch in batches:
            for bucket, pair, members in zip(batch["bucket"], batch["pair"], batch["members"]):
                found: set[int] = set()
                for node, others, _ in links_between(members, least):
                    found.add(node)
                    found.update(others.tolist())
                yield pd.DataFrame([(bucket, pair, *(m[c] for c in columns[2:])) for m in members if m["node"] in found],
                                   columns=columns)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group in groupby(rows, lambda row: (row["bucket"], row["pair"])):
            members = list(group)
            bags: dict[int, list[np.ndarray]] = {}
            for member in members:
                bags.setdefault(member["node"], []).append(np.frombuffer(member["regions"], dtype=np.uint64))
            class_of = {member["node"]: member["class"] for member in members}
            groups, links = Groups(class_of.values()), []
            for node, others, _ in links_between(members, least):
                for other in others.tolist():
                    if groups.apart(class_of[node], class_of[other]) and any(
                            exact_similarity(a, b) >= similarity for a in bags[node] for b in bags[other]):
                        groups.join(class_of[node], class_of[other])
                        links.append((node, other))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(ends, pa.int64()) for ends in zip(*links)], ["left", "right"])

    schema = "bucket bigint, pair array<bigint>, node bigint, class bigint, block bigint, sketch binary"
    return (block_members(texts, apart).mapInPandas(with_partners, schema).join(regions.hint("merge"), "node")
            .repartition("bucket", "pair").sortWithinPartitions("bucket", "pair")
            .mapInArrow(check, "left bigint, right bigint"))


def text_regions(documents: DataFrame, texts: DataFrame) -> DataFrame:
    """(node, regions) of the given (node, digest), read from the documents."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"], "regions": [
                weight_regions(hasher.shingles(text)).tobytes() for text in batch["text"]]})

    return (documents.select(F.col("doc_id").alias("node"), F.md5(F.col("text").cast("binary")).alias("digest"), "text")
            .join(texts.hint("merge"), ["node", "digest"]).select("node", "text")
            .mapInPandas(compute, "node bigint, regions binary"))


def verified_links(links: DataFrame, regions: DataFrame, similarity: float) -> DataFrame:
    """Links between texts that are truly similar, without those that others make redundant.

    Both ends of a link are dealt into cells, and each pair of cells is checked by
    itself, so a text with many links is read once for each cell and not for each link.
    """
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for texts, pairs in zip(batch["texts"], batch["pairs"]):
                bags: dict[int, list[np.ndarray]] = {}
                for text in texts:
                    bags.setdefault(text["node"], []).append(np.frombuffer(text["regions"], dtype=np.uint64))
                groups = Groups(bags)
                for pair in pairs:
                    left, right = pair["left"], pair["right"]
                    if groups.apart(left, right) and any(exact_similarity(a, b) >= similarity
                                                         for a in bags[left] for b in bags[right]):
                        found.append((left, right))
                        groups.join(left, right)
            yield pd.DataFrame(found, columns=["left", "right"])

    size = regions.agg(F.sum(F.length("regions"))).first()[0] or 0
    cells = max(LEAST_CELLS, size // CELL_BYTES)
    cell = F.pmod(F.xxhash64("left"), F.lit(cells)) * cells + F.pmod(F.xxhash64("right"), F.lit(cells))
    pairs = links.select(cell.alias("cell"), F.struct("left", "right").alias("pair"))
    texts = (pairs.select("cell", F.explode(F.array("pair.left", "pair.right")).alias("node")).distinct()
             .join(regions.hint("merge"), "node").select("cell", F.struct("node", "regions").alias("text")))
    return (pairs.unionByName(texts, allowMissingColumns=True).groupBy("cell")
            .agg(F.collect_list("text").alias("texts"), F.collect_list("pair").alias("pairs"))
            .select("texts", "pairs").mapInPandas(check, "left bigint, right bigint"))


def similar_classes(documents: DataFrame, texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(node, component) of all rows of (node, digest, buckets, sketch) that are linked to another."""
    # Only buckets with several texts need the sketches.  Merge joins are asked for,
    # so that the plan doesn't change with the size of the tables.
    members = texts.select("node", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    places = stored(members.join(shared.hint("merge"), "bucket").select("node", "bucket", "n"), "near-duplicate-places")
    least = similarity - MARGIN
    regions = stored(text_regions(documents, texts.select("node", "digest").join(
        places.select("node").distinct().hint("merge"), "node")), "near-duplicate-regions")
    likely = stored(links_in_blocks(texts, places, least), "near-duplicate-likely-links")
    links = stored(verified_links(likely, regions, similarity), "near-duplicate-links")
    classes = stored(connected_components(links), "near-duplicate-classes")
    # The closest links join nearly all that belongs together, so few texts are left to compare in full.
    apart = stored(places_apart(places, classes), "near-duplicate-places-apart")
    likely = stored(closest_links_across_blocks(texts, apart, least), "near-duplicate-likely-links")
    if likely.isEmpty():
        return classes
    links = links.unionByName(stored(verified_links(likely, regions, similarity), "near-duplicate-links"))
    classes = stored(connected_components(links), "near-duplicate-classes")
    apart = stored(places_apart(places, classes), "near-duplicate-places-apart")
    further = stored(joining_links_across_blocks(texts, apart, regions, least, similarity), "near-duplicate-links")
    return classes if further.isEmpty() else stored(connected_components(links.unionByName(further)), "near-duplicate-classes")


def group_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id): the least doc_id among all documents linked to this one by near copies.

    Needs ``doc_id`` and ``text``; other columns are ignored and rows with a null
    doc_id are left out.  Case, punctuation and white space don't count.  Equal
    texts always share a class, null and empty ones too; a text without words is
    like no other text.  Rows that repeat a doc_id give one row, in the least
    class of their texts.  An empty table gives an empty result.
    """
    sketches = stored(sketch_documents(documents), "near-duplicate-sketches")
    texts = stored(sketches.groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets"),
                                                    F.first("sketch").alias("sketch")),
                   "near-duplicate-texts")
    of_text = texts.select("digest", "node").join(
        similar_classes(documents, texts, similarity), "node", "left").select(
        "digest", F.coalesce("component", "node").alias("class_id"))
    return (sketches.select("doc_id", "digest").join(stored(of_text, "near-duplicate-text-classes"), "digest")
            .groupBy("doc_id").agg(F.min("class_id").alias("class_id")))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of near copies that it belongs to."""
    return group_near_duplicates(read_table(spark, data_dir, DOCUMENTS))
