"""Named Parquet tables and their schemas.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Readers always select the columns a job needs so the scan's ``ReadSchema``
stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_POSTS = "raw_posts"
LABELLED_POSTS = "labelled_posts"
INCOMING_POSTS = "incoming_posts"
POST_ARCHIVES = "post_archives"
BATCH_TIMINGS = "batch_timings"
TUNING_RUNS = "tuning_runs"
LEXICON = "lexicon"
BOOSTERS = "boosters"
NEGATORS = "negators"
LEMMAS = "lemmas"
STOP_WORDS = "stop_words"

# Columns of a labelled post file, in file order (the classifier's input).
LABELLED_FILE_SCHEMA = T.StructType([
    T.StructField("rawData", T.StringType(), True),
    T.StructField("tokens", T.StringType(), True),
    T.StructField("sentiment", T.DoubleType(), True),
    T.StructField("Category", T.StringType(), True),
])

LABELLED_SCHEMA = T.StructType(
    [T.StructField("post_id", T.LongType(), True)] + LABELLED_FILE_SCHEMA.fields)

LABELLED_COLUMNS = ["post_id", "rawData", "tokens", "sentiment", "Category"]

RAW_POST_COLUMNS = ["post_id", "author", "posted_at", "fetched_at", "lang", "content",
                    "reply_to", "like_count", "repost_count", "hashtags"]


SCHEMAS = {RAW_POSTS: (
    "post_id bigint, author string, posted_at timestamp_ntz, fetched_at timestamp_ntz, lang string, content string, "
    "reply_to bigint, like_count bigint, repost_count bigint, hashtags array<string>")}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table from a data folder, with its declared schema where there is one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))
