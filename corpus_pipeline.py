"""From raw documents to token ids: the stages of a training corpus.

Every stage takes (spark, docs, data_dir), with docs as the stage before left them,
and returns the documents that it keeps.  All but the last return the columns of
``documents``.  Each result is written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm import byte_bpe, decontamination, language_id, line_dedup, near_duplicates
from tonality.llm.common import BENCHMARK, DOCUMENTS, stored
from tonality.sources.tables import read_table


def keep_identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: null, empty and letterless texts."""
    trees = language_id.learn_languages(docs.where(~language_id.held_out(F.col("doc_id"))))
    if not trees.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return (language_id.identify_languages(docs, trees).where(F.col("lang_pred") != language_id.UNKNOWN)
            .select(docs.columns))


def remove_copied_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete passages that an earlier document has, and documents of which nothing is left."""
    kept = line_dedup.remove_copied_passages(docs).where(F.trim("text") != "")
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies, once.

    Documents without an id belong to no group and stay.
    """
    classes = stored(near_duplicates.group_near_duplicates(docs), "document-classes")
    return (docs.join(classes.hint("merge"), "doc_id", "left").where("class_id is null or class_id = doc_id")
            .select(docs.columns).dropDuplicates(["doc_id", "text"]))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.find_benchmark_passages(docs, read_table(spark, data_dir, BENCHMARK))
    leaking = stored(leaks.select("doc_id").distinct(), "benchmark-leaks")
    return docs.join(leaking.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add token ids, and whether decoding them gives the text back."""
    ranks = byte_bpe.vocabulary_ranks()
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks)
    return decoded.withColumn("lossless", F.col("decoded") == F.col("text").cast("binary")).drop("decoded")


STAGES = [
    ("language identification", keep_identified_languages),
    ("line deduplication", remove_copied_passages),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
