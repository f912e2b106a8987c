"""Plain-SQL statements of the text rules, for cross-checking jobs in DuckDB.

The jobs themselves run on Spark; these fragments restate the same rules in
standard SQL over the same named tables (``raw_posts``, ``lexicon``, ...), so
tests can compare a Spark result with an independent computation.  The
scoring statement deliberately works the other way round from the Spark code:
it unnests tokens and joins them to the resource tables.
"""

from __future__ import annotations

WS = r"[\t-\r\x1c-\x20\x85\p{Zs}]"
NON_WS = r"[^\t-\r\x1c-\x20\x85\p{Zs}]"


def cleaned(expr: str) -> str:
    """SQL for clean_text of ``expr`` (null treated as empty)."""
    s = f"lower(coalesce({expr}, ''))"
    s = f"regexp_replace({s}, 'http{NON_WS}+|www{NON_WS}+|@[\\p{{L}}\\p{{N}}_]+', '', 'g')"
    s = f"regexp_replace({s}, '\\p{{Nd}}', '', 'g')"
    s = f"regexp_replace({s}, '[^a-zA-Z\\t-\\r\\x1c-\\x20\\x85\\p{{Z}}]', '', 'g')"
    s = f"trim(regexp_replace({s}, '{WS}+', ' ', 'g'), ' ')"
    return s


def tokens_of(expr: str) -> str:
    """SQL list of the space-separated, non-empty pieces of ``expr``."""
    return f"list_filter(string_split({expr}, ' '), lambda x: x <> '')"


# One-row relation of the word lists; queries using stop_filtered or
# lemmatized add ``_res`` to their FROM clause.
RES_CTE = """
_res AS (SELECT (SELECT list(term) FROM stop_words) AS stop,
                (SELECT list(form ORDER BY form) FROM lemmas) AS forms,
                (SELECT list(lemma ORDER BY form) FROM lemmas) AS lems)"""


def stop_filtered(tokens_expr: str) -> str:
    return f"list_filter({tokens_expr}, lambda x: NOT list_contains(_res.stop, x))"


def scores_cte(source: str, key: str, tokens_col: str) -> str:
    """CTEs ending in ``scores(<key>, score)`` for a relation with a token list.

    ``source`` is a relation with a unique ``key`` column and a list column
    ``tokens_col``.
    """
    return f"""
_tok AS (
  SELECT {key} AS k, {tokens_col} AS toks,
         coalesce(list_position({tokens_col}, 'but'), 0) AS but_pos,
         unnest({tokens_col}) AS t, unnest(generate_series(1, len({tokens_col}))) AS i
  FROM {source}
),
_hit AS (
  SELECT _tok.*, l.valence AS v FROM _tok JOIN lexicon l ON l.term = _tok.t
),
_contrib AS (
  SELECT h.k,
    CAST((h.v + sign(h.v) * (coalesce(b1.weight, 0) * 1.00 + coalesce(b2.weight, 0) * 0.95
                              + coalesce(b3.weight, 0) * 0.90))
     * CASE (CASE WHEN h.i > 1 AND h.toks[h.i - 1] IN (SELECT term FROM negators) THEN 1 ELSE 0 END
           + CASE WHEN h.i > 2 AND h.toks[h.i - 2] IN (SELECT term FROM negators) THEN 1 ELSE 0 END
           + CASE WHEN h.i > 3 AND h.toks[h.i - 3] IN (SELECT term FROM negators) THEN 1 ELSE 0 END)
         WHEN 0 THEN 1.000000 WHEN 1 THEN -0.740000 WHEN 2 THEN 0.547600 ELSE -0.405224 END
     * CASE WHEN h.but_pos = 0 THEN 1.0 WHEN h.i < h.but_pos THEN 0.5
            WHEN h.i > h.but_pos THEN 1.5 ELSE 1.0 END AS DECIMAL(38, 12)) AS c
  FROM _hit h
  LEFT JOIN boosters b1 ON h.i > 1 AND b1.term = h.toks[h.i - 1]
  LEFT JOIN boosters b2 ON h.i > 2 AND b2.term = h.toks[h.i - 2]
  LEFT JOIN boosters b3 ON h.i > 3 AND b3.term = h.toks[h.i - 3]
),
_sums AS (SELECT k, CAST(sum(c) AS DOUBLE) AS s FROM _contrib GROUP BY k),
scores AS (
  SELECT src.{key} AS {key}, coalesce(round(_sums.s / sqrt(_sums.s * _sums.s + 15), 4), 0.0) AS score
  FROM {source} src LEFT JOIN _sums ON _sums.k = src.{key}
)"""


def category_of(score_expr: str) -> str:
    return (f"CASE WHEN {score_expr} IS NULL THEN NULL WHEN {score_expr} <= -0.5 THEN 'Negative' "
            f"WHEN {score_expr} >= 0.5 THEN 'Positive' ELSE 'Neutral' END")


def lemmatized(tokens_expr: str) -> str:
    return f"list_transform({tokens_expr}, lambda x: coalesce(_res.lems[list_position(_res.forms, x)], x))"


# Latest row per post_id, scored, with its category: the common input of the
# per-post reports.  Columns: post_id, author, posted_at, fetched_at, lang,
# like_count, repost_count, hashtags, score, Category.
LATEST_SCORED_POSTS_CTE = f"""
_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) AS _rn
    FROM raw_posts) WHERE _rn = 1
),
_latest_tok AS (
  SELECT post_id, {tokens_of(cleaned('content'))} AS toks FROM _latest
),
{scores_cte('_latest_tok', 'post_id', 'toks').strip()},
latest_scored AS (
  SELECT l.post_id, l.author, l.posted_at, l.fetched_at, l.lang, l.like_count, l.repost_count,
         l.hashtags, s.score, {category_of('s.score')} AS Category
  FROM _latest l JOIN scores s USING (post_id)
)"""
