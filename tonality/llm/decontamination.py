"""Find passages of benchmark items in documents.

For an item of n words, the windows of n words in a document are compared
with it by SimHash, a 64-bit fingerprint of the weighted word shingles whose
Hamming distance grows with the angle between two texts:

1. a window is fingerprinted where it shares a word shingle with an item of
   its size, placed so that the shared shingle lies at the same place in both.
   A window without a common shingle has similarity zero;
2. fingerprints within :data:`RADIUS` bits are found by multi-index blocks.
   The 64 bits are cut into RADIUS + 1 blocks; two fingerprints that differ in
   at most RADIUS bits agree in one block at least, so an equality join on
   (window size, block, bits) loses none of them;
3. each pair found is verified by the exact weighted Jaccard similarity of the
   two texts' shingles.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm.common import BENCHMARK, DOCUMENTS, let, word_list
from tonality.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At a similarity of 0.8 two fingerprints differ in 10 of 64 bits on average,
# with a standard deviation of 3.
RADIUS = 19
BITS = 64


def shingle_hashes(words: Column, size: int = SHINGLE_WORDS) -> Column:
    """One 64-bit hash for each run of ``size`` words, repeats kept, in order."""
    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - size)
        return F.when(F.size(w) < size, F.array().cast("array<bigint>")).otherwise(
            F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)])))

    return let(words, hashed)


def simhash(shingles: Column) -> Column:
    """Bit b is set where more shingles (repeats count) have bit b set than not."""
    def bit(mask: Column) -> Column:
        surplus = F.aggregate(shingles, F.lit(0), lambda total, h:
                              total + F.when(h.bitwiseAND(mask) != 0, 1).otherwise(-1))
        return F.when(surplus > 0, F.lit("1")).otherwise(F.lit("0"))

    masks = [1 << b for b in range(BITS - 1)] + [-(1 << (BITS - 1))]
    return F.array_join(F.transform(F.array(*[F.lit(m).cast("bigint") for m in masks]), bit), "")


def fingerprint_blocks(fingerprint: Column, radius: int = RADIUS) -> Column:
    """The radius + 1 blocks of a bit string, each led by its number."""
    cuts = [BITS * b // (radius + 1) for b in range(radius + 2)]
    return let(fingerprint, lambda bits: F.array(*[
        F.concat(F.lit(f"{b}:"), F.substring(bits, start + 1, end - start))
        for b, (start, end) in enumerate(zip(cuts, cuts[1:]))]))


def weighted_similarity(left: Column, right: Column) -> Column:
    """Jaccard similarity of two bags of shingles: shared over united weight."""
    def count(bag: Column, value: Column) -> Column:
        return F.size(F.filter(bag, lambda h: h == value))

    shared = F.aggregate(F.array_intersect(left, right), F.lit(0), lambda total, h:
                         total + F.least(count(left, h), count(right, h)))
    return let(shared, lambda s: F.try_divide(s.cast("double"), F.size(left) + F.size(right) - s))


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame,
                            similarity: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """Documents that hold a benchmark item: (doc_id, item_id, similarity).

    ``documents`` has doc_id and text, ``benchmark`` has item_id and text; more
    columns are ignored.  One row for each pair whose best window reaches
    ``similarity``.  Case, punctuation and white space do not count.  Null or
    empty texts, and texts of fewer than five words, have no shingle and match
    nothing; at either end of a document a window may be shorter than the item.
    Repeated rows give one result row.  Either table may be empty.

    The benchmark's shingles are joined by hash; Spark broadcasts them while
    they are below its size threshold and shuffles both sides beyond it.
    """
    items = (benchmark.select("item_id", word_list(F.col("text")).alias("words"))
             .select("item_id", F.size("words").alias("width"), shingle_hashes(F.col("words")).alias("item_shingles"))
             .where(F.size("item_shingles") > 0).distinct())
    anchors = (items.select("width", F.posexplode("item_shingles").alias("place", "shingle")).distinct()
               .groupBy("shingle").agg(F.collect_set(F.struct("width", "place")).alias("places")))

    texts = documents.select("doc_id", word_list(F.col("text")).alias("words"))
    hits = (texts.select("doc_id", F.posexplode(shingle_hashes(F.col("words"))).alias("at", "shingle"))
            .join(anchors, "shingle")
            .select("doc_id", "at", F.explode("places").alias("spot"))
            .select("doc_id", F.struct(F.greatest(F.col("at") - F.col("spot.place"), F.lit(0)).alias("start"),
                                       F.col("spot.width").alias("width")).alias("window"))
            .groupBy("doc_id").agg(F.collect_set("window").alias("windows")))
    windows = (documents.select("doc_id", "text").join(hits, "doc_id")
               .select("doc_id", "windows", shingle_hashes(word_list(F.col("text"))).alias("shingles"))
               .select("doc_id", "shingles", F.explode("windows").alias("window"))
               .select("doc_id", F.col("window.width").alias("width"),
                       F.slice("shingles", F.col("window.start") + 1,
                               F.col("window.width") - (SHINGLE_WORDS - 1)).alias("shingles"))
               .distinct())

    marked = windows.select("*", F.explode(fingerprint_blocks(simhash(F.col("shingles")), radius)).alias("block"))
    sought = items.select("*", F.explode(fingerprint_blocks(simhash(F.col("item_shingles")), radius)).alias("block"))
    return (marked.join(sought, ["width", "block"])
            .select("doc_id", "item_id", weighted_similarity(F.col("shingles"), F.col("item_shingles"))
                    .alias("similarity"))
            .where(F.col("similarity") >= similarity)
            .groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity")))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document and benchmark item whose text it holds, with their similarity."""
    return find_benchmark_passages(read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, BENCHMARK))
