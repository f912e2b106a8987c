"""Documents with equal texts, found by merging sorted runs of digests in a tree.

Texts are equal when they are identical without their ASCII white space.  Every
partition of the table turns into one run: its digests in order, each once, with the
best of its rows.  Runs are merged :data:`FAN_IN` at a time, round by round.  In each
round a run hands over its digests by one more digit of their hash, so after the last
round all entries of a digest have met, and no task has seen more than ``FAN_IN`` of
them at once.  A text that a third of all rows hold costs one entry for each run.

The answer goes back the same way: from the digest to the runs that hold it, and from a
run to its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm.common import DOCUMENTS, stored
from tonality.sources.tables import read_table

FAN_IN = 16
ASCII_SPACE = " \t\n\x0b\x0c\r"

# The same groups from one window over all documents.
EXACT_COPIES_SQL = r"""
WITH t AS (SELECT doc_id, length(coalesce(text, '')) AS chars,
                  sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256 FROM documents),
g AS (SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id) AS keep_id,
             count(*) OVER (PARTITION BY text_sha256) AS group_size FROM t)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM g
"""


def digest_rows(documents: DataFrame) -> DataFrame:
    """(doc_id, digest, run, rank) of each document; the least rank of a group stays."""
    text = F.coalesce("text", F.lit(""))
    # The longest text comes first, then the least id; a row without one comes last.
    rank = F.struct((-F.length(text)).alias("shortness"), F.col("doc_id").isNull().alias("nameless"),
                    F.col("doc_id"), F.monotonically_increasing_id().alias("row"))
    return documents.select("doc_id", F.sha2(F.translate(text, ASCII_SPACE, ""), 256).alias("digest"),
                            F.spark_partition_id().alias("run"), rank.alias("rank"))


def merge_runs(runs: DataFrame, run_count: int) -> DataFrame:
    """(digest, best, size): all runs of (run, digest, best, size) merged into one entry for each digest."""
    rounds = 1
    while FAN_IN ** rounds < run_count:
        rounds += 1
    goal = F.pmod(F.xxhash64("digest"), F.lit(FAN_IN ** rounds))
    for left in reversed(range(rounds)):
        # Digits already exchanged are those of the digest, the others still those of the run.
        kept = F.lit(FAN_IN ** left)
        runs = (runs.withColumn("run", goal - goal % kept + F.col("run") % kept)
                .groupBy("run", "digest").agg(F.min("best").alias("best"), F.sum("size").alias("size")))
    return runs.select("digest", "best", "size")


def find_exact_copies(documents: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of each row: its group of equal texts and who stays.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Null text counts as
    empty.  Of equal texts, the one with the most characters stays, white space
    included, then the one with the least doc_id, rows without one last.  Exactly one row of a group is kept, also where rows
    repeat.  An empty table gives an empty result.
    """
    rows = stored(digest_rows(documents), "document-digests")
    last_run = rows.agg(F.max("run")).first()[0] or 0
    runs = stored(rows.groupBy("run", "digest").agg(F.min("rank").alias("best"), F.count(F.lit(1)).alias("size")),
                  "digest-runs")
    # Merge joins at every size: neither side has a bound.
    answers = (runs.select("run", "digest").join(merge_runs(runs, last_run + 1).hint("merge"), "digest"))
    return (rows.join(answers.hint("merge"), ["run", "digest"])
            .select("doc_id", F.col("best.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
                    (F.col("rank.row") == F.col("best.row")).alias("kept"), F.col("digest").alias("text_sha256")))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of equal texts."""
    return find_exact_copies(read_table(spark, data_dir, DOCUMENTS))
