"""Jobs over the labelled corpus: validation, class balance, splits and shards.

The labelled corpus (``post_id, rawData, tokens, sentiment, Category``) is the
training input.  It is dirty: nulls, stray categories from rows split at a
stray quote, and repeated rows.  These jobs validate it, describe it and cut
it reproducibly into train/test sides, folds, samples and shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonality.functions import sentiment
from tonality.operators import numbering, splits
from tonality.operators.resources import load_resources
from tonality.plans import sql_text
from tonality.session import work_path
from tonality.sources import tables

COLUMNS = tables.LABELLED_COLUMNS
SHARDS = 20


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.LABELLED_POSTS).select(*COLUMNS)


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with no null in any column, repeats kept."""
    return labelled(spark, data_dir).dropna(how="any")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled row whose five columns are all non-null."""
    return complete_rows(spark, data_dir)


DROP_INCOMPLETE_SQL = """
SELECT post_id, rawData, tokens, sentiment, Category FROM labelled_posts
WHERE post_id IS NOT NULL AND rawData IS NOT NULL AND tokens IS NOT NULL
  AND sentiment IS NOT NULL AND Category IS NOT NULL
"""


def sentiment_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored score bucketed into Negative / Neutral / Positive."""
    return labelled(spark, data_dir).select(
        "post_id", "sentiment", sentiment.categorize("sentiment").alias("category"))


SENTIMENT_CATEGORY_SQL = f"""
SELECT post_id, sentiment, {sql_text.category_of('sentiment')} AS category FROM labelled_posts
"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each Category among complete rows and the majority class(es)."""
    counts = complete_rows(spark, data_dir).groupBy("Category").agg(F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy()  # over the per-class rows only: one row per class
    return counts.select(
        "Category", "rows",
        (F.col("rows") / F.sum("rows").over(whole)).alias("share"),
        (F.col("rows") == F.max("rows").over(whole)).alias("is_majority"))


CLASS_BALANCE_SQL = f"""
WITH c AS (SELECT Category, count(*) AS rows FROM ({DROP_INCOMPLETE_SQL}) GROUP BY Category)
SELECT Category, rows, rows / sum(rows) OVER () AS share, rows = max(rows) OVER () AS is_majority FROM c
"""


def quarantine_reason() -> F.Column:
    """First failed check of a labelled row, or null when it is fit for training."""
    any_null = F.lit(False)
    for c in COLUMNS:
        any_null = any_null | F.col(c).isNull()
    bucket = sentiment.categorize("sentiment")
    return (F.when(any_null, F.lit("null_column"))
            .when(~F.col("Category").isin(*sentiment.CATEGORIES), F.lit("bad_category"))
            .when(F.col("Category") != bucket, F.lit("score_mismatch"))
            .when((F.col("sentiment") < -1) | (F.col("sentiment") > 1), F.lit("score_range")))


def quarantine_labelled_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write accepted and quarantined rows to separate tables; return post_id and reason.

    Each table is written by a scan of its own, since checking a row costs less than
    storing it in between; the result is read back from both.
    """
    out_dir = out_dir or work_path(spark, "quarantine")
    checked = labelled(spark, data_dir).withColumn("reason", quarantine_reason())
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{out_dir}/accepted")
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantined")
    accepted = spark.read.parquet(f"{out_dir}/accepted").select("post_id", F.lit(None).cast("string").alias("reason"))
    rejected = spark.read.parquet(f"{out_dir}/quarantined").select("post_id", "reason")
    return accepted.unionByName(rejected)


QUARANTINE_LABELLED_ROWS_SQL = f"""
SELECT post_id, CASE
  WHEN post_id IS NULL OR rawData IS NULL OR tokens IS NULL OR sentiment IS NULL OR Category IS NULL THEN 'null_column'
  WHEN Category NOT IN ('Negative', 'Neutral', 'Positive') THEN 'bad_category'
  WHEN Category <> {sql_text.category_of('sentiment')} THEN 'score_mismatch'
  WHEN sentiment < -1 OR sentiment > 1 THEN 'score_range'
END AS reason FROM labelled_posts
"""


def relabel_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored Category against the category recomputed from rawData."""
    res = load_resources(spark, data_dir, preparation=False)
    rows = (labelled(spark, data_dir)
            .where(F.col("rawData").isNotNull() & F.col("Category").isin(*sentiment.CATEGORIES))
            .select("Category", "rawData"))
    scored = sentiment.add_text_score(rows, "rawData", res, out="_s")
    return (scored.groupBy("Category", sentiment.categorize("_s").alias("new_category"))
            .agg(F.count(F.lit(1)).alias("rows")))


RELABEL_AGREEMENT_SQL = f"""
WITH _rows AS (
  SELECT row_number() OVER () AS rk, Category, {sql_text.tokens_of(sql_text.cleaned('rawData'))} AS toks
  FROM labelled_posts WHERE rawData IS NOT NULL AND Category IN ('Negative', 'Neutral', 'Positive')
),
{sql_text.scores_cte('_rows', 'rk', 'toks').strip()}
SELECT r.Category, {sql_text.category_of('s.score')} AS new_category, count(*) AS rows
FROM _rows r JOIN scores s ON s.rk = r.rk GROUP BY 1, 2
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """'train' or 'test' for every labelled row, from the seeded id hash."""
    return labelled(spark, data_dir).select("post_id", splits.split_side("post_id").alias("split"))


def _u_sql(salt: str) -> str:
    return (f"(CAST(('0x' || substr(md5('{salt}' || CAST(post_id AS VARCHAR)), 1, 8)) AS UBIGINT)"
            " / 4294967296.0)")


TRAIN_TEST_SPLIT_SQL = f"""
SELECT post_id, CASE WHEN {_u_sql('100:')} < 0.7 THEN 'train' ELSE 'test' END AS split FROM labelled_posts
"""


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows on the train side of the split (repeats kept)."""
    return splits.train_rows(complete_rows(spark, data_dir))


def held_out_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows on the test side of the split (repeats kept)."""
    return splits.test_rows(complete_rows(spark, data_dir))


_TRAIN_SQL = f"SELECT * FROM ({DROP_INCOMPLETE_SQL}) WHERE {_u_sql('100:')} < 0.7"
_TEST_SQL = f"SELECT * FROM ({DROP_INCOMPLETE_SQL}) WHERE {_u_sql('100:')} >= 0.7"


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validation fold of every training row."""
    return training_rows(spark, data_dir).select("post_id", splits.fold_of("post_id").alias("fold"))


FOLD_ASSIGNMENT_SQL = f"""
SELECT post_id, CAST(floor(3 * {_u_sql('fold:7:')}) AS INTEGER) AS fold FROM ({_TRAIN_SQL})
"""


def sample_exact(spark: SparkSession, data_dir: str, n: int = 10000) -> DataFrame:
    """A seeded sample of exactly min(n, rows) labelled rows."""
    return splits.sample_exact(labelled(spark, data_dir), n)


SAMPLE_EXACT_SQL = f"""
SELECT post_id, rawData, tokens, sentiment, Category FROM labelled_posts
ORDER BY {_u_sql('42:')}, post_id LIMIT 10000
"""


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category -> label index by falling frequency, ties in code-point order."""
    counts = training_rows(spark, data_dir).groupBy("Category").agg(F.count(F.lit(1)).alias("count"))
    # The window runs over one row per class.
    order = Window.orderBy(F.desc("count"), F.asc("Category"))
    return counts.select("Category", (F.row_number().over(order) - 1).cast("double").alias("label"), "count")


LABEL_INDEX_SQL = f"""
WITH c AS (SELECT Category, count(*) AS count FROM ({_TRAIN_SQL}) GROUP BY Category)
SELECT Category, CAST(row_number() OVER (ORDER BY count DESC, Category COLLATE C ASC) - 1 AS DOUBLE) AS label, count
FROM c
"""


def numbered_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """All labelled rows numbered 1..n in post_id order, and n."""
    return numbering.number_rows(labelled(spark, data_dir), ["post_id"])


def numbered_ids(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """post_id and row_num of all labelled rows, and n; only the id is shuffled."""
    return numbering.number_rows(labelled(spark, data_dir).select("post_id"), ["post_id"])


def row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """post_id and its 1-based position in post_id order."""
    numbered, _ = numbered_ids(spark, data_dir)
    return numbered.select("post_id", "row_num")


ROW_NUMBERS_SQL = "SELECT post_id, row_number() OVER (ORDER BY post_id) AS row_num FROM labelled_posts"


def row_range(spark: SparkSession, data_dir: str, start: int = 1001, end: int = 2000) -> DataFrame:
    """Rows numbered start..end (inclusive) with all columns and row_num."""
    numbered, _ = numbered_rows(spark, data_dir)
    return numbered.where(F.col("row_num").between(start, end)).select(*COLUMNS, "row_num")


ROW_RANGE_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (ORDER BY post_id) AS row_num FROM labelled_posts)
WHERE row_num BETWEEN 1001 AND 2000
"""


def shard_ranges(spark: SparkSession, data_dir: str, k: int = SHARDS) -> DataFrame:
    """Contiguous shards: 1..k-1 hold n div k rows, the last the rest."""
    numbered, n = numbered_ids(spark, data_dir)
    return numbered.select("post_id", "row_num", numbering.shard_of(F.col("row_num"), n, k).alias("shard"))


SHARD_RANGES_SQL = """
WITH r AS (SELECT post_id, row_number() OVER (ORDER BY post_id) AS row_num, count(*) OVER () AS n FROM labelled_posts)
SELECT post_id, row_num,
       CAST(CASE WHEN n // 20 = 0 THEN 20 ELSE least(ceil(row_num / (n // 20)), 20) END AS INTEGER) AS shard
FROM r
"""


def shard_balanced(spark: SparkSession, data_dir: str, k: int = SHARDS) -> DataFrame:
    """Balanced chunks: the first n mod k chunks get one extra row."""
    numbered, n = numbered_ids(spark, data_dir)
    return numbered.select("post_id", "row_num",
                           numbering.balanced_chunk_of(F.col("row_num"), n, k).alias("chunk"))


SHARD_BALANCED_SQL = """
WITH r AS (SELECT post_id, row_number() OVER (ORDER BY post_id) AS row_num, count(*) OVER () AS n FROM labelled_posts),
p AS (SELECT *, n // 20 AS q, n % 20 AS rem FROM r)
SELECT post_id, row_num, CAST(CASE WHEN row_num <= rem * (q + 1) THEN ceil(row_num / (q + 1))
                                   ELSE rem + ceil((row_num - rem * (q + 1)) / q) END AS INTEGER) AS chunk
FROM p
"""
