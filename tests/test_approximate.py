"""Approximate reports stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

from tests import oracle
from tonality.plans import post_reports as pr
from tonality.plans import post_text as pt


def test_distinct_terms_within_bound(spark, medium_dir):
    exact = {r.lang: r.terms for r in pt.lang_vocabulary(spark, medium_dir).collect()}
    approx = {r.lang: r.approx_terms for r in pt.approx_distinct_terms(spark, medium_dir).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - exact[k]) / max(1, exact[k]) for k in approx]
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_score_quantiles_within_rank_bound(spark, medium_dir):
    con = oracle.duck(medium_dir)
    scores = {}
    for author, score in con.execute(
            f"WITH {pr.sql_text.LATEST_SCORED_POSTS_CTE.strip()} SELECT author, score FROM latest_scored").fetchall():
        scores.setdefault(author, []).append(score)
    for r in pr.approx_score_quantiles(spark, medium_dir).collect():
        vals = sorted(scores[r.author])
        n = len(vals)
        assert r.posts == n
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - got) < 1e-12]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)


def test_top_hashtags_are_the_largest(spark, medium_dir):
    con = oracle.duck(medium_dir)
    exact = dict(con.execute(
        f"WITH {pr.sql_text.LATEST_SCORED_POSTS_CTE.strip()}, {pr._TAGS_CTE.strip()} "
        "SELECT tag, count(*) FROM _tags GROUP BY tag").fetchall())
    top = pr.approx_top_hashtags(spark, medium_dir).collect()
    assert len(top) == min(20, len(exact))
    for r in top:
        assert r.approx_posts == exact[r.tag]
    cutoff = sorted(exact.values(), reverse=True)[len(top) - 1]
    assert all(r.approx_posts >= cutoff for r in top)
