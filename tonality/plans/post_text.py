"""Text preparation jobs over scraped posts, and the labelled-corpus job.

The single-step jobs (lower-case, strip URLs, tokenise, ...) each expose one
stage of the preparation chain on every distinct fetch of a post, so a stage
can be inspected or reused on its own.  ``label_corpus`` runs the whole chain
and writes the labelled corpus that the classifier trains on.

Rows equal in (post_id, fetched_at) are copies, so "one row per distinct
fetch" is a dedupe on that key: a hash aggregation whose map-side step drops
copies before the shuffle.  The text work itself is a narrow projection after
the shuffle, where the rows are already spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.functions import sentiment, text
from tonality.operators import posts
from tonality.operators.resources import Resources, load_resources
from tonality.plans import sql_text
from tonality.session import work_path
from tonality.sources import delimited, tables

KEY = ["post_id", "fetched_at"]


def distinct_fetches(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """One row per distinct (post_id, fetched_at) with the given extra columns."""
    raw = tables.read_table(spark, data_dir, tables.RAW_POSTS).select(*KEY, *columns)
    return posts.distinct_by(raw, KEY)


def _fetch_step(spark, data_dir, out: str, fn) -> DataFrame:
    return distinct_fetches(spark, data_dir, ["content"]).select(*KEY, fn(F.col("content")).alias(out))


def lower_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unicode lower case of each fetch's content."""
    return _fetch_step(spark, data_dir, "lowered", text.lower_case)


def strip_urls_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased content with URLs and @mentions deleted."""
    return _fetch_step(spark, data_dir, "stripped", lambda c: text.strip_urls_mentions(text.lower_case(c)))


def strip_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content with every decimal digit deleted."""
    return _fetch_step(spark, data_dir, "digitless", text.strip_digits)


def strip_non_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content reduced to ASCII letters and whitespace."""
    return _fetch_step(spark, data_dir, "letters_only", text.strip_non_letters)


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content with whitespace runs collapsed to one space and trimmed."""
    return _fetch_step(spark, data_dir, "collapsed", text.collapse_whitespace)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content with null replaced by the empty string."""
    return _fetch_step(spark, data_dir, "text", text.fill_missing)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full cleaning chain on each fetch."""
    return _fetch_step(spark, data_dir, "cleaned", text.clean_text)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text split into words."""
    return _fetch_step(spark, data_dir, "tokens", lambda c: text.tokenize(text.clean_text(c)))


def prepared_words(content: F.Column, res: Resources) -> F.Column:
    """clean -> tokenize -> remove stop words -> lemmatize (the classifier's words)."""
    filtered = text.remove_stop_words(text.tokenize(text.clean_text(content)), res.stop_words)
    return text.lemmatize(filtered, res.lemmas)


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token lists without stop words, order and repeats kept."""
    res = load_resources(spark, data_dir, scoring=False)
    return _fetch_step(spark, data_dir, "filtered",
                       lambda c: text.remove_stop_words(text.tokenize(text.clean_text(c)), res.stop_words))


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop-filtered tokens replaced by their lemmas."""
    res = load_resources(spark, data_dir, scoring=False)
    return _fetch_step(spark, data_dir, "lemmas_out", lambda c: prepared_words(c, res))


def join_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemma lists stored as one space-joined string."""
    res = load_resources(spark, data_dir, scoring=False)
    return _fetch_step(spark, data_dir, "tokens_text", lambda c: text.join_tokens(prepared_words(c, res)))


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon score of each distinct fetch."""
    res = load_resources(spark, data_dir, preparation=False)
    fetches = distinct_fetches(spark, data_dir, ["content"])
    return sentiment.add_text_score(fetches, "content", res).select(*KEY, "score")


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one copy of each distinct raw row (every column compared)."""
    return posts.dedupe_rows(tables.read_table(spark, data_dir, tables.RAW_POSTS))


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` distinct rows by (post_id, fetched_at), text untruncated.

    The first ``n`` keys are found without their text, which is then fetched
    for those keys alone.
    """
    raw = tables.read_table(spark, data_dir, tables.RAW_POSTS).select(*KEY, "content")
    first = raw.select(*KEY).distinct().orderBy(*KEY).limit(n)
    return raw.join(F.broadcast(first), KEY, "left_semi").distinct().orderBy(*KEY)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct rows of each post table.

    One aggregation per table: identical rows are grouped (map-side first),
    then the group sizes are summed, giving both counts from one shuffle.
    """
    out = None
    for name in (tables.RAW_POSTS, tables.LABELLED_POSTS, tables.INCOMING_POSTS):
        df = tables.read_table(spark, data_dir, name)
        counts = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
                  .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                       F.count(F.lit(1)).alias("distinct_rows"))
                  .select(F.lit(name).alias("table_name"), "rows", "distinct_rows"))
        out = counts if out is None else out.unionByName(counts)
    return out


# --- the labelled corpus ---------------------------------------------------

def label_posts(raw: DataFrame, res: Resources) -> DataFrame:
    """Label raw post rows: rawData, lemma tokens, lexicon score and Category.

    ``raw`` needs ``post_id`` and ``content``; other columns pass through.  The
    score is computed on cleaned text with stop words still in; the stored
    tokens are stop-filtered lemmas.
    """
    prepared = (raw
                .withColumn("rawData", text.fill_missing("content"))
                .withColumn("_tokens", text.tokenize(text.clean_text("rawData"))))
    scored = sentiment.add_score(prepared, "_tokens", res, out="sentiment")
    words = text.lemmatize(text.remove_stop_words(F.col("_tokens"), res.stop_words), res.lemmas)
    return (scored
            .withColumn("tokens", text.join_tokens(words))
            .withColumn("Category", sentiment.categorize("sentiment"))
            .drop("_tokens"))


def labelled_corpus(spark: SparkSession, data_dir: str, res: Resources | None = None) -> DataFrame:
    """The labelled corpus as a DataFrame (whole-row duplicates removed first)."""
    res = res or load_resources(spark, data_dir)
    raw = tables.read_table(spark, data_dir, tables.RAW_POSTS)
    distinct = posts.dedupe_rows(raw).select("post_id", "content")
    return label_posts(distinct, res).select(*tables.LABELLED_COLUMNS)


def label_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label all raw posts and write the corpus as headed tab-separated text.

    The result is read back from the written files, so it is exactly what a
    training job will see.
    """
    out_dir = out_dir or work_path(spark, "labelled_corpus")
    corpus = labelled_corpus(spark, data_dir)
    delimited.write_delimited(corpus, out_dir, sep="\t")
    return delimited.read_delimited(spark, out_dir, tables.LABELLED_SCHEMA, sep="\t")


_DISTINCT_FETCH_CTE = f"""
_fetch AS (SELECT DISTINCT post_id, fetched_at, content FROM raw_posts),
{sql_text.RES_CTE.strip()}"""

LOWER_CASE_SQL = f"WITH {_DISTINCT_FETCH_CTE.strip()} SELECT post_id, fetched_at, lower(content) AS lowered FROM _fetch"
STRIP_DIGITS_SQL = (f"WITH {_DISTINCT_FETCH_CTE.strip()} SELECT post_id, fetched_at, "
                    "regexp_replace(content, '\\p{Nd}', '', 'g') AS digitless FROM _fetch")
STRIP_NON_LETTERS_SQL = (f"WITH {_DISTINCT_FETCH_CTE.strip()} SELECT post_id, fetched_at, "
                         "regexp_replace(content, '[^a-zA-Z\\t-\\r\\x1c-\\x20\\x85\\p{Z}]', '', 'g') "
                         "AS letters_only FROM _fetch")
STRIP_URLS_MENTIONS_SQL = (f"WITH {_DISTINCT_FETCH_CTE.strip()} SELECT post_id, fetched_at, "
                           f"regexp_replace(lower(content), 'http{sql_text.NON_WS}*|www{sql_text.NON_WS}*"
                           "|@[\\p{L}\\p{N}_]+', '', 'g') AS stripped FROM _fetch")
COLLAPSE_WHITESPACE_SQL = (f"WITH {_DISTINCT_FETCH_CTE.strip()} SELECT post_id, fetched_at, "
                           f"trim(regexp_replace(content, '{sql_text.WS}+', ' ', 'g'), ' ') AS collapsed FROM _fetch")
FILL_MISSING_SQL = (f"WITH {_DISTINCT_FETCH_CTE.strip()} SELECT post_id, fetched_at, "
                    "coalesce(content, '') AS text FROM _fetch")
CLEAN_TEXT_SQL = (f"WITH {_DISTINCT_FETCH_CTE.strip()} SELECT post_id, fetched_at, "
                  f"{sql_text.cleaned('content')} AS cleaned FROM _fetch")
TOKENIZE_SQL = (f"WITH {_DISTINCT_FETCH_CTE.strip()} SELECT post_id, fetched_at, "
                f"{sql_text.tokens_of(sql_text.cleaned('content'))} AS tokens FROM _fetch")
REMOVE_STOP_WORDS_SQL = (f"WITH {_DISTINCT_FETCH_CTE.strip()} SELECT post_id, fetched_at, "
                         f"{sql_text.stop_filtered(sql_text.tokens_of(sql_text.cleaned('content')))} AS filtered "
                         "FROM _fetch, _res")
LEMMATIZE_SQL = (f"WITH {_DISTINCT_FETCH_CTE.strip()} SELECT post_id, fetched_at, "
                 f"{sql_text.lemmatized(sql_text.stop_filtered(sql_text.tokens_of(sql_text.cleaned('content'))))}"
                 " AS lemmas_out FROM _fetch, _res")
JOIN_TOKENS_SQL = (f"WITH {_DISTINCT_FETCH_CTE.strip()} SELECT post_id, fetched_at, array_to_string("
                   f"{sql_text.lemmatized(sql_text.stop_filtered(sql_text.tokens_of(sql_text.cleaned('content'))))}"
                   ", ' ') AS tokens_text FROM _fetch, _res")
SENTIMENT_SCORE_SQL = f"""
WITH {_DISTINCT_FETCH_CTE.strip()},
_keyed AS (SELECT row_number() OVER () AS rk, post_id, fetched_at,
                  {sql_text.tokens_of(sql_text.cleaned('content'))} AS toks FROM _fetch),
{sql_text.scores_cte('_keyed', 'rk', 'toks').strip()}
SELECT k.post_id, k.fetched_at, s.score FROM _keyed k JOIN scores s ON s.rk = k.rk
"""
DEDUPE_ROWS_SQL = "SELECT DISTINCT * FROM raw_posts"
PREVIEW_SQL = ("SELECT post_id, fetched_at, content FROM (SELECT DISTINCT * FROM raw_posts) "
               "ORDER BY post_id, fetched_at LIMIT 20")
ROW_COUNT_SQL = """
SELECT 'raw_posts' AS table_name, (SELECT count(*) FROM raw_posts) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_posts)) AS distinct_rows
UNION ALL
SELECT 'labelled_posts', (SELECT count(*) FROM labelled_posts),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM labelled_posts))
UNION ALL
SELECT 'incoming_posts', (SELECT count(*) FROM incoming_posts),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM incoming_posts))
"""

_LABEL_CORPUS_CTE = f"""
{sql_text.RES_CTE.strip()},
_rows AS (SELECT row_number() OVER () AS rk, post_id, coalesce(content, '') AS rawData
          FROM (SELECT DISTINCT * FROM raw_posts)),
_keyed AS (SELECT rk, post_id, rawData, {sql_text.tokens_of(sql_text.cleaned('rawData'))} AS toks FROM _rows),
{sql_text.scores_cte('_keyed', 'rk', 'toks').strip()},
corpus AS (
  SELECT k.post_id, k.rawData,
         array_to_string({sql_text.lemmatized(sql_text.stop_filtered('k.toks'))}, ' ') AS tokens,
         s.score AS sentiment, {sql_text.category_of('s.score')} AS Category
  FROM _keyed k JOIN scores s ON s.rk = k.rk, _res
)"""

LABEL_CORPUS_SQL = f"WITH {_LABEL_CORPUS_CTE.strip()}\nSELECT post_id, rawData, tokens, sentiment, Category FROM corpus"

# The corpus joined back to each distinct raw row's language (normalised).
_CORPUS_WITH_LANG_CTE = f"""
{sql_text.RES_CTE.strip()},
_rows AS (SELECT row_number() OVER () AS rk, post_id, coalesce(content, '') AS rawData,
                 lower(trim(lang)) AS lang
          FROM (SELECT DISTINCT * FROM raw_posts)),
_keyed AS (SELECT rk, post_id, rawData, lang,
                  {sql_text.tokens_of(sql_text.cleaned('rawData'))} AS toks FROM _rows),
{sql_text.scores_cte('_keyed', 'rk', 'toks').strip()},
corpus AS (
  SELECT DISTINCT k.post_id, k.rawData, k.lang,
         array_to_string({sql_text.lemmatized(sql_text.stop_filtered('k.toks'))}, ' ') AS tokens,
         s.score AS sentiment, {sql_text.category_of('s.score')} AS Category
  FROM _keyed k JOIN scores s ON s.rk = k.rk, _res
)"""


def corpus_with_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled rows, each with its raw row's normalised language.

    Labels depend on the text alone, so rows are made distinct before they are labelled.
    """
    raw = tables.read_table(spark, data_dir, tables.RAW_POSTS).select(
        "post_id", text.fill_missing("content").alias("content"), text.normalise_lang("lang").alias("lang"))
    return label_posts(raw.distinct(), load_resources(spark, data_dir)).select(*tables.LABELLED_COLUMNS, "lang")


def lang_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: labelled rows, total tokens and distinct lemma terms.

    Distinct terms are counted with a two-level aggregation ((lang, term),
    then lang), each with a map-side step, so a dominant language is never
    collected in one task.
    """
    corpus = corpus_with_lang(spark, data_dir).withColumn("_w", text.split_tokens("tokens"))
    per_lang = corpus.groupBy("lang").agg(F.count(F.lit(1)).alias("posts"),
                                          F.sum(F.size("_w")).cast("long").alias("tokens"))
    terms = (corpus.select("lang", F.explode("_w").alias("term")).distinct()
             .groupBy("lang").agg(F.count(F.lit(1)).alias("terms")))
    return (per_lang.join(terms, per_lang["lang"].eqNullSafe(terms["lang"]), "left")
            .select(per_lang["lang"], "posts", "tokens",
                    F.coalesce(terms["terms"], F.lit(0)).cast("long").alias("terms")))


LANG_VOCABULARY_SQL = f"""
WITH {_CORPUS_WITH_LANG_CTE.strip()},
_w AS (SELECT lang, string_split(tokens, ' ') AS w FROM corpus),
_w2 AS (SELECT lang, list_filter(w, lambda x: x <> '') AS w FROM _w)
SELECT lang, count(*) AS posts, sum(len(w))::BIGINT AS tokens,
       (SELECT count(DISTINCT t) FROM (SELECT unnest(b.w) AS t FROM _w2 b WHERE b.lang IS NOT DISTINCT FROM a.lang)) AS terms
FROM _w2 a GROUP BY lang
"""


def approx_distinct_terms(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct lemma terms per language (HyperLogLog++ sketches).

    The sketch is merged across partitions, so no language's terms are ever
    gathered in one place; ``rsd`` is the relative standard deviation.
    """
    corpus = corpus_with_lang(spark, data_dir)
    return (corpus.select("lang", F.explode_outer(text.split_tokens("tokens")).alias("term"))
            .groupBy("lang").agg(F.approx_count_distinct("term", rsd).alias("approx_terms")))


def top_terms_by_category(spark: SparkSession, data_dir: str, k: int = 20,
                          buckets: int = 64) -> DataFrame:
    """The ``k`` most frequent lemma tokens of each sentiment category.

    Ranking runs in two rounds: first within (category, term-hash bucket)
    groups, keeping ``k`` per bucket, then over the at most ``k * buckets``
    survivors per category.  No category's whole vocabulary is ever ranked
    in a single task, and the result is exact because every global top-k
    term is in its bucket's top-k.
    """
    raw = tables.read_table(spark, data_dir, tables.RAW_POSTS).select(
        "post_id", text.fill_missing("content").alias("content"))
    corpus = label_posts(raw.distinct(), load_resources(spark, data_dir))
    counts = (corpus.select("Category", F.explode(text.split_tokens("tokens")).alias("term"))
              .groupBy("Category", "term").agg(F.count(F.lit(1)).alias("occurrences")))
    order = [F.desc("occurrences"), F.asc("term")]
    from pyspark.sql import Window
    bucket = F.pmod(F.xxhash64("term"), F.lit(buckets))
    local = (counts.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("Category", "_b").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_r", "_b"))
    return (local.withColumn("rank", F.row_number().over(Window.partitionBy("Category").orderBy(*order)))
            .where(F.col("rank") <= k)
            .select("Category", "term", "occurrences", F.col("rank").cast("int").alias("rank")))


TOP_TERMS_BY_CATEGORY_SQL = f"""
WITH {_LABEL_CORPUS_CTE.strip()},
_d AS (SELECT DISTINCT post_id, rawData, tokens, sentiment, Category FROM corpus),
_t AS (SELECT Category, unnest(list_filter(string_split(tokens, ' '), lambda x: x <> '')) AS term FROM _d),
_c AS (SELECT Category, term, count(*) AS occurrences FROM _t GROUP BY 1, 2)
SELECT * FROM (
  SELECT Category, term, occurrences,
         CAST(row_number() OVER (PARTITION BY Category ORDER BY occurrences DESC, term ASC) AS INTEGER) AS rank
  FROM _c) WHERE rank <= 20
"""
