"""Uniform shuffle of a table into shards of exactly equal row counts.

A uniformly random order of n rows, cut into shards, sends a random number of
each input block's rows to each shard.  Those numbers follow the multivariate
hypergeometric law, so they can be drawn first, from the block sizes alone:

1. count the rows of every block (a block is a hash range of the key);
2. draw the block-by-shard matrix of row counts, with the shard sizes fixed;
3. permute each block locally and deal its rows out by the matrix;
4. exchange the rows, and permute again within each shard.

Only the block counts and the matrix pass through the driver; their size
depends on the number of blocks, not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonality.llm.common import DOCUMENTS, quoted, shuffle_partitions, unused
from tonality.sources.tables import read_table

SHARDS = 24
SEED = 20260
LEAST_BLOCKS = 256
BLOCKS_PER_PARTITION = 4


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items, taken without replacement, are good ones.

    Inverts the distribution over twelve standard deviations around its mean,
    which leaves out less than floating point can express.  Counts may be of
    any size.
    """
    total = good + bad
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    mean = drawn * good / total
    spread = (mean * (bad / total) * ((total - drawn) / max(1, total - 1))) ** 0.5
    first = max(low, int(mean - 12 * spread) - 12)
    last = min(high, int(mean + 12 * spread) + 12)
    k = np.arange(first, last, dtype=np.float64)
    steps = np.log((good - k) * (drawn - k)) - np.log((k + 1) * (bad - drawn + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    cumulative = np.cumsum(np.exp(logs - logs.max()))
    return first + int(np.searchsorted(cumulative, rng.random() * cumulative[-1], side="right"))


def communication_matrix(block_rows: Sequence[int], shard_rows: Sequence[int], seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard, drawn as a uniform shuffle would."""
    rng = np.random.default_rng(seed)
    room = list(shard_rows)
    matrix = []
    for rows in block_rows:
        left, others, sent = rows, sum(room), []
        for j, free in enumerate(room):
            others -= free
            sent.append(draw_hypergeometric(rng, free, others, left))
            left -= sent[j]
        room = [free - s for free, s in zip(room, sent)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(rows: DataFrame, key: Sequence[str], shards: int = SHARDS, seed: int = SEED,
                        blocks: int | None = None) -> DataFrame:
    """Add ``shard`` (0 to shards-1) and ``slot`` (0, 1, ... within the shard).

    Every order of the rows is equally likely, and shard sizes differ by one
    row at most.  The result depends on the rows and ``seed`` only, not on how
    the table is partitioned.  ``key`` names hashable columns that tell rows
    apart: nulls count as a value, and rows equal in ``key`` take neighbouring
    places in the local order, in any order among themselves.  An empty table
    gives an empty result.  Existing columns called shard or slot are replaced.
    """
    spark = rows.sparkSession
    blocks = blocks or max(LEAST_BLOCKS, BLOCKS_PER_PARTITION * shuffle_partitions(spark))
    rows = rows.drop("shard", "slot")
    block, first, second, rank, ends, part, offset = unused(
        rows, "block", "first", "second", "rank", "ends", "part", "offset")
    keys = quoted(key)
    keyed = (rows.withColumn(first, F.xxhash64(F.lit(seed), *keys))
             .withColumn(second, F.xxhash64(F.lit(seed + 1), *keys))
             .withColumn(block, F.pmod(F.xxhash64(F.lit(seed + 2), *keys), F.lit(blocks)).cast("int")))

    counted = {r[0]: r[1] for r in keyed.groupBy(block).count().collect()}
    sizes = [counted.get(b, 0) for b in range(blocks)]
    n = sum(sizes)
    matrix = communication_matrix(sizes, [n // shards + (j < n % shards) for j in range(shards)], seed)
    table = spark.createDataFrame(
        [(b, [int(x) for x in np.cumsum(sent)]) for b, sent in enumerate(matrix)],
        f"{block} int, {ends} array<bigint>")

    # The table of row counts has one row for each block, so it is safe to broadcast.
    local = Window.partitionBy(block).orderBy(first, *keys)
    dealt = (keyed.withColumn(rank, F.row_number().over(local))
             .join(F.broadcast(table), block)
             .withColumn("shard", F.size(F.filter(ends, lambda end: end < F.col(rank))))
             .drop(rank, ends, block, first))

    # Parts of a shard are ranges of the second random number: the order within
    # a shard is the order of its parts, then the order within each part.
    parts = -(-blocks // shards)
    dealt = dealt.withColumn(part, F.pmod(F.shiftright(second, 20), F.lit(parts)).cast("int"))
    before = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("shard", part).count()
               .select("shard", part, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(offset)))
    within = Window.partitionBy("shard", part).orderBy(second, *keys)
    return (dealt.withColumn("slot", F.row_number().over(within) - 1)
            .join(F.broadcast(offsets), ["shard", part])
            .withColumn("slot", F.col(offset) + F.col("slot"))
            .select(*quoted(rows.columns), "shard", "slot"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, shuffled into 24 shards whose row counts differ by one at most."""
    documents = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(documents, ["doc_id"]).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
