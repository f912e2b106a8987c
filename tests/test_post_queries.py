"""Post text and report jobs against the same questions asked of DuckDB."""

from __future__ import annotations

import pytest

from tests import oracle
from tonality.plans import post_reports as pr
from tonality.plans import post_text as pt

CASES = [
    (pt.lower_case, pt.LOWER_CASE_SQL),
    (pt.strip_urls_mentions, pt.STRIP_URLS_MENTIONS_SQL),
    (pt.strip_digits, pt.STRIP_DIGITS_SQL),
    (pt.strip_non_letters, pt.STRIP_NON_LETTERS_SQL),
    (pt.collapse_whitespace, pt.COLLAPSE_WHITESPACE_SQL),
    (pt.fill_missing, pt.FILL_MISSING_SQL),
    (pt.clean_text, pt.CLEAN_TEXT_SQL),
    (pt.tokenize, pt.TOKENIZE_SQL),
    (pt.remove_stop_words, pt.REMOVE_STOP_WORDS_SQL),
    (pt.lemmatize, pt.LEMMATIZE_SQL),
    (pt.join_tokens, pt.JOIN_TOKENS_SQL),
    (pt.sentiment_score, pt.SENTIMENT_SCORE_SQL),
    (pt.dedupe_rows, pt.DEDUPE_ROWS_SQL),
    (pt.preview, pt.PREVIEW_SQL),
    (pt.row_count, pt.ROW_COUNT_SQL),
    (pt.label_corpus, pt.LABEL_CORPUS_SQL),
    (pt.lang_vocabulary, pt.LANG_VOCABULARY_SQL),
    (pt.top_terms_by_category, pt.TOP_TERMS_BY_CATEGORY_SQL),
    (pr.category_counts_by_lang, pr.CATEGORY_COUNTS_BY_LANG_SQL),
    (pr.author_sentiment, pr.AUTHOR_SENTIMENT_SQL),
    (pr.daily_sentiment_trend, pr.DAILY_SENTIMENT_TREND_SQL),
    (pr.hashtag_sentiment, pr.HASHTAG_SENTIMENT_SQL),
    (pr.engagement_by_category, pr.ENGAGEMENT_BY_CATEGORY_SQL),
    (pr.negative_author_ranking, pr.NEGATIVE_AUTHOR_RANKING_SQL),
    (pr.late_posts, pr.LATE_POSTS_SQL),
    (pr.duplicate_posts, pr.DUPLICATE_POSTS_SQL),
    (pr.lexicon_hit_counts, pr.LEXICON_HIT_COUNTS_SQL),
    (pr.copied_texts, pr.COPIED_TEXTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_duckdb(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    oracle.check(job(spark, data_dir), sql, data_dir)


def test_threads_match_a_walk_over_the_links(spark, small_dir):
    latest = {}
    for post in pr.latest_scored_posts(spark, small_dir, ["author", "reply_to"]).collect():
        latest[post.post_id] = post
    neighbours = {}
    for post in latest.values():
        neighbours.setdefault(post.post_id, set())
        if post.reply_to is not None:
            neighbours[post.post_id].add(post.reply_to)
            neighbours.setdefault(post.reply_to, set()).add(post.post_id)
    expected, seen = {}, set()
    for start in latest:
        if start in seen:
            continue
        thread, waiting = {start}, [start]
        while waiting:
            new = neighbours[waiting.pop()] - thread
            thread |= new
            waiting.extend(new)
        seen |= thread
        members = [latest[i] for i in thread if i in latest]
        expected[min(m.post_id for m in members)] = (
            len(members), len({m.author for m in members}), sum(m.Category == "Negative" for m in members),
            pytest.approx(sum(m.score for m in members) / len(members)))
    found = {r.thread_id: tuple(r)[1:] for r in pr.thread_sentiment(spark, small_dir).collect()}
    assert found == expected
