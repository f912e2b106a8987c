"""Reports over scraped posts: sentiment by language, author, day, hashtag.

Each post counts once, through its most recent fetch (its latest counts and
text).  The plan for all of them is the same and is built once in
:func:`latest_scored_posts`:

1. scan only the needed columns of ``raw_posts``;
2. score every fetch in a narrow projection (cleaning and lexicon scoring run
   as JVM expressions over inlined resources, no join, no shuffle);
3. drop the text and keep the latest fetch per post with a hash aggregation
   whose map-side step collapses repeated fetches before the shuffle, so only
   a few small columns cross the network and a hot key cannot pile up in one
   task;
4. aggregate, again with a partial step, into a result whose size is bounded
   by the number of groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonality.functions import sentiment, text
from tonality.ml import features
from tonality.operators import posts
from tonality.operators.components import connected_components
from tonality.operators.resources import load_resources
from tonality.plans import sql_text
from tonality.plans.post_text import prepared_words
from tonality.session import work_path
from tonality.sources import tables


def latest_scored_posts(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Latest fetch of every post with ``score`` and ``Category``, plus ``columns``."""
    res = load_resources(spark, data_dir, preparation=False)
    wanted = ["post_id", "fetched_at", "content"] + [c for c in columns if c not in ("post_id", "fetched_at")]
    raw = posts.spread_for_cpu(tables.read_table(spark, data_dir, tables.RAW_POSTS).select(*wanted))
    scored = (sentiment.add_text_score(raw, "content", res)
              .withColumn("Category", sentiment.categorize("score"))
              .drop("content"))
    keep = [c for c in scored.columns if c != "post_id"]
    return posts.latest_per_key(scored, "post_id", "fetched_at", keep)


def category_counts_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per normalised language and lexicon category (each post once)."""
    latest = latest_scored_posts(spark, data_dir, ["lang"])
    return (latest.groupBy(text.normalise_lang("lang").alias("lang"), "Category")
            .agg(F.count(F.lit(1)).alias("posts")))


CATEGORY_COUNTS_BY_LANG_SQL = f"""
WITH {sql_text.LATEST_SCORED_POSTS_CTE.strip()}
SELECT lower(trim(lang)) AS lang, Category, count(*) AS posts
FROM latest_scored GROUP BY 1, 2
"""


def author_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: posts, posts per category and mean score."""
    latest = latest_scored_posts(spark, data_dir, ["author"])
    return (latest.groupBy("author").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("Category") == "Negative", 1)).alias("negative"),
        F.count(F.when(F.col("Category") == "Neutral", 1)).alias("neutral"),
        F.count(F.when(F.col("Category") == "Positive", 1)).alias("positive"),
        F.avg("score").alias("mean_score")))


AUTHOR_SENTIMENT_SQL = f"""
WITH {sql_text.LATEST_SCORED_POSTS_CTE.strip()}
SELECT author, count(*) AS posts,
       count(*) FILTER (WHERE Category = 'Negative') AS negative,
       count(*) FILTER (WHERE Category = 'Neutral') AS neutral,
       count(*) FILTER (WHERE Category = 'Positive') AS positive,
       avg(score) AS mean_score
FROM latest_scored GROUP BY author
"""


def daily_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting day and category: posts and mean score (null dates left out)."""
    latest = latest_scored_posts(spark, data_dir, ["posted_at"])
    return (latest.where(F.col("posted_at").isNotNull())
            .groupBy(F.to_date("posted_at").alias("day"), "Category")
            .agg(F.count(F.lit(1)).alias("posts"), F.avg("score").alias("mean_score")))


DAILY_SENTIMENT_TREND_SQL = f"""
WITH {sql_text.LATEST_SCORED_POSTS_CTE.strip()}
SELECT CAST(posted_at AS DATE) AS day, Category, count(*) AS posts, avg(score) AS mean_score
FROM latest_scored WHERE posted_at IS NOT NULL GROUP BY 1, 2
"""


def _post_tags(latest: DataFrame) -> DataFrame:
    tags = F.array_distinct(F.filter(F.transform("hashtags", lambda t: F.lower(F.trim(t))),
                                     lambda t: t.isNotNull() & (t != "")))
    return latest.select("post_id", "score", "Category", F.explode(tags).alias("tag"))


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per case-folded hashtag: posts, mean score and share of negative posts."""
    latest = latest_scored_posts(spark, data_dir, ["hashtags"])
    return (_post_tags(latest).groupBy("tag").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("score").alias("mean_score"),
        F.avg(F.when(F.col("Category") == "Negative", 1.0).otherwise(0.0)).alias("negative_share")))


_TAGS_CTE = """
_tags AS (
  SELECT DISTINCT post_id, score, Category, lower(trim(tag)) AS tag
  FROM (SELECT post_id, score, Category, unnest(hashtags) AS tag FROM latest_scored)
  WHERE tag IS NOT NULL AND lower(trim(tag)) <> ''
)"""

HASHTAG_SENTIMENT_SQL = f"""
WITH {sql_text.LATEST_SCORED_POSTS_CTE.strip()},
{_TAGS_CTE.strip()}
SELECT tag, count(*) AS posts, avg(score) AS mean_score,
       avg(CASE WHEN Category = 'Negative' THEN 1.0 ELSE 0.0 END) AS negative_share
FROM _tags GROUP BY tag
"""


def approx_top_hashtags(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` hashtags carried by most posts.

    Counting per tag is a distributed hash aggregation, so counts are exact
    (which meets any approximation bound); only the final top-k step runs as
    a bounded per-partition top-k plus merge.
    """
    latest = latest_scored_posts(spark, data_dir, ["hashtags"])
    counts = _post_tags(latest).groupBy("tag").agg(F.count(F.lit(1)).alias("approx_posts"))
    return counts.orderBy(F.desc("approx_posts"), F.asc("tag")).limit(k)


def engagement_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: posts, mean likes, mean reposts and maximum likes."""
    latest = latest_scored_posts(spark, data_dir, ["like_count", "repost_count"])
    return latest.groupBy("Category").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("like_count").alias("mean_likes"),
        F.avg("repost_count").alias("mean_reposts"),
        F.max("like_count").alias("max_likes"))


ENGAGEMENT_BY_CATEGORY_SQL = f"""
WITH {sql_text.LATEST_SCORED_POSTS_CTE.strip()}
SELECT Category, count(*) AS posts, avg(like_count) AS mean_likes,
       avg(repost_count) AS mean_reposts, max(like_count) AS max_likes
FROM latest_scored GROUP BY Category
"""


def negative_author_ranking(spark: SparkSession, data_dir: str, k: int = 10,
                            min_posts: int = 20) -> DataFrame:
    """Top ``k`` authors by share of negative posts among those with enough posts."""
    latest = latest_scored_posts(spark, data_dir, ["author"])
    per_author = (latest.groupBy("author").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("Category") == "Negative", 1)).alias("_neg"))
        .where(F.col("posts") >= min_posts)
        .select("author", "posts", (F.col("_neg") / F.col("posts")).alias("negative_share")))
    order = [F.desc("negative_share"), F.desc("posts"), F.asc("author")]
    top = per_author.orderBy(*order).limit(k)
    # The ranking window sees at most k rows.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


NEGATIVE_AUTHOR_RANKING_SQL = f"""
WITH {sql_text.LATEST_SCORED_POSTS_CTE.strip()},
_a AS (
  SELECT author, count(*) AS posts,
         count(*) FILTER (WHERE Category = 'Negative') / count(*) AS negative_share
  FROM latest_scored GROUP BY author HAVING count(*) >= 20
)
SELECT * FROM (
  SELECT author, posts, negative_share,
         CAST(row_number() OVER (ORDER BY negative_share DESC, posts DESC, author ASC) AS INTEGER) AS rank
  FROM _a) WHERE rank <= 10
"""


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each author's post scores, with exact post counts.

    ``percentile_approx`` merges mergeable sketches across partitions, so an
    author holding a large share of all posts is summarised without gathering
    their rows in one task.
    """
    latest = latest_scored_posts(spark, data_dir, ["author"])
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], 10000)
    return (latest.groupBy("author").agg(q.alias("_q"), F.count(F.lit(1)).alias("posts"))
            .select("author", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75"), "posts"))


def late_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting day: posts, posts first fetched over 24 hours later, max delay."""
    raw = tables.read_table(spark, data_dir, tables.RAW_POSTS).select("post_id", "posted_at", "fetched_at")
    first = posts.earliest_per_key(raw, "post_id", "fetched_at", ["posted_at", "fetched_at"])
    delay_us = F.timestamp_diff("MICROSECOND", F.col("posted_at"), F.col("fetched_at"))
    return (first.where(F.col("posted_at").isNotNull())
            .withColumn("_delay", delay_us)
            .groupBy(F.to_date("posted_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count(F.when(F.col("_delay") > 24 * 3600 * 1_000_000, 1)).alias("late_posts"),
                 (F.max("_delay") / F.lit(3600 * 1_000_000.0)).alias("max_delay_hours")))


LATE_POSTS_SQL = """
WITH first AS (
  SELECT * FROM (
    SELECT post_id, posted_at, fetched_at,
           row_number() OVER (PARTITION BY post_id ORDER BY fetched_at) AS rn FROM raw_posts)
  WHERE rn = 1 AND posted_at IS NOT NULL
)
SELECT CAST(posted_at AS DATE) AS day, count(*) AS posts,
       count(*) FILTER (WHERE epoch_us(fetched_at) - epoch_us(posted_at) > 86400000000) AS late_posts,
       max(epoch_us(fetched_at) - epoch_us(posted_at)) / 3600000000.0 AS max_delay_hours
FROM first GROUP BY 1
"""


def duplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts fetched more than once: copies, distinct versions, fetch span, text change."""
    raw = tables.read_table(spark, data_dir, tables.RAW_POSTS)
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("post_id").agg(
        F.sum("_n").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.coalesce(F.min("content") != F.max("content"), F.lit(False)).alias("content_changed"))
        .where(F.col("copies") >= 2))


DUPLICATE_POSTS_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM raw_posts GROUP BY ALL)
SELECT post_id, sum(n)::BIGINT AS copies, count(*) AS versions, min(fetched_at) AS first_fetch,
       max(fetched_at) AS last_fetch, coalesce(count(DISTINCT content) > 1, false) AS content_changed
FROM v GROUP BY post_id HAVING sum(n) >= 2
"""


def lexicon_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lexicon term: occurrences in cleaned posts and posts containing it.

    Each post counts once (latest fetch).  Other tokens are dropped within
    their row, and hits are added up before the shuffle.
    """
    res = load_resources(spark, data_dir, preparation=False)
    terms = sorted(res.lexicon)
    raw = posts.spread_for_cpu(tables.read_table(spark, data_dir, tables.RAW_POSTS)
                               .select("post_id", "fetched_at", "content"))
    latest = posts.latest_per_key(raw, "post_id", "fetched_at", ["fetched_at", "content"])
    hits = latest.select(F.filter(text.tokenize(text.clean_text("content")), lambda t: t.isin(terms)).alias("hits"))
    counts = features.term_statistics(hits, "hits").select(
        "term", F.col("total").alias("occurrences"), F.col("df").alias("posts"))
    lexicon = tables.read_table(spark, data_dir, tables.LEXICON).select("term", "valence")
    return (lexicon.join(counts, "term", "left")
            .select("term", "valence",
                    F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"),
                    F.coalesce("posts", F.lit(0)).cast("long").alias("posts")))


LEXICON_HIT_COUNTS_SQL = f"""
WITH _latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) AS _rn
    FROM raw_posts) WHERE _rn = 1
),
_tok AS (SELECT post_id, unnest({sql_text.tokens_of(sql_text.cleaned('content'))}) AS t FROM _latest),
_cnt AS (SELECT t AS term, count(*) AS occurrences, count(DISTINCT post_id) AS posts FROM _tok GROUP BY t)
SELECT l.term, l.valence, coalesce(c.occurrences, 0) AS occurrences, coalesce(c.posts, 0) AS posts
FROM lexicon l LEFT JOIN _cnt c ON c.term = l.term
"""


def copied_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts that at least two authors posted, compared by their lemma tokens.

    Each post counts once (latest fetch); posts without tokens are left out.
    Case, links, mentions, digits, punctuation and stop words make no
    difference, word order does.  A text posted very often is added up by
    author before it is shuffled.
    """
    res = load_resources(spark, data_dir, scoring=False)
    raw = tables.read_table(spark, data_dir, tables.RAW_POSTS).select(
        "post_id", "fetched_at", "author", "posted_at",
        text.join_tokens(prepared_words(F.col("content"), res)).alias("tokens"))
    latest = posts.latest_per_key(raw, "post_id", "fetched_at", ["author", "posted_at", "tokens"])
    by_author = latest.where("tokens <> ''").groupBy("tokens", "author").agg(
        F.count(F.lit(1)).alias("posts"), F.min("posted_at").alias("first"), F.max("posted_at").alias("last"))
    return (by_author.groupBy("tokens").agg(
        F.sum("posts").alias("posts"), F.count(F.lit(1)).alias("authors"),
        F.min("first").alias("first_posted_at"), F.max("last").alias("last_posted_at"))
        .where(F.col("authors") >= 2))


COPIED_TEXTS_SQL = f"""
WITH {sql_text.RES_CTE.strip()},
_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) AS _rn
    FROM raw_posts) WHERE _rn = 1
),
_t AS (SELECT author, posted_at, array_to_string(
         {sql_text.lemmatized(sql_text.stop_filtered(sql_text.tokens_of(sql_text.cleaned('content'))))}, ' ') AS tokens
       FROM _latest, _res)
SELECT tokens, count(*) AS posts, count(DISTINCT author) AS authors,
       min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at
FROM _t WHERE tokens <> '' GROUP BY tokens HAVING count(DISTINCT author) >= 2
"""


def thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, authors and mood of every reply thread, named by its least post_id.

    Posts are linked to the post they reply to, which may be missing from the
    table.  Threads are the connected groups, however long their chains and
    whether or not they loop.  A post without links is a thread of its own.
    """
    path = work_path(spark, "thread_posts")
    latest_scored_posts(spark, data_dir, ["author", "reply_to"]).write.parquet(path)
    scored = spark.read.parquet(path)
    threads = connected_components(scored, "post_id", "reply_to").withColumnRenamed("node", "post_id")
    thread = F.coalesce("component", "post_id").alias("thread")
    # Authors are counted in two steps, so a long thread isn't gathered in one task.
    by_author = (scored.join(threads, "post_id", "left").groupBy(thread, "author").agg(
        F.min("post_id").alias("least"), F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("Category") == "Negative").alias("negative"), F.sum("score").alias("score")))
    return by_author.groupBy("thread").agg(
        F.min("least").alias("thread_id"), F.sum("posts").alias("posts"), F.count(F.lit(1)).alias("authors"),
        F.sum("negative").alias("negative"), (F.sum("score") / F.sum("posts")).alias("mean_score")).drop("thread")
