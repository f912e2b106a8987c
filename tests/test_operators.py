"""General operators on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tonality.functions import text
from tonality.ml import text_model as tm
from tonality.operators import components, splits
from tonality.operators.components import connected_components


def test_lookups_hold_dictionaries_of_any_size(spark):
    lemmas = {f"form{i}": f"lemma{i}" for i in range(50_000)}
    row = spark.createDataFrame([(["form7", "other", "form49999", ""],)], "t array<string>").select(
        text.lemmatize("t", lemmas).alias("t")).first()
    assert row.t == ["lemma7", "other", "lemma49999", ""]


def test_bare_url_starts_stay(spark):
    cases = {"awww": "awww", "awwww": "a", "http x": "http x", "see http://a.b now": "see  now", "@me hi": " hi"}
    rows = spark.createDataFrame([(c,) for c in cases], "c string")
    assert {r.c: r.s for r in rows.select("c", text.strip_urls_mentions("c").alias("s")).collect()} == cases


def test_exact_sample_is_the_first_n_by_hash(spark):
    rows = spark.range(500).select(F.col("id").alias("post_id"))
    order = [r.post_id for r in rows.orderBy(splits.hash_bits("post_id", splits.SAMPLE_SALT), "post_id").collect()]
    for n in (0, 1, 250, 500, 900):
        assert sorted(r.post_id for r in splits.sample_exact(rows, n).collect()) == sorted(order[:n])


def test_components_follow_chains_loops_and_hubs(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(31, 30), (30, 31), (40, 40), (None, 1)]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "left bigint, right bigint")).collect()}
    assert found == ({i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)} | {30: 30, 31: 30, 40: 40})


def test_dense_groups_start_with_a_link_for_each_node(spark, monkeypatch):
    sizes, large_star = [], components._large_star
    monkeypatch.setattr(components, "_large_star", lambda edges: sizes.append(edges.count()) or large_star(edges))
    links = [(i, j) for i in range(60) for j in range(i)] + [(100, 101)]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "left bigint, right bigint")).collect()}
    assert found == {i: 0 for i in range(60)} | {100: 100, 101: 100}
    assert max(sizes) == 60


def test_categories_unknown_to_a_model_match_no_prediction(spark):
    train = spark.createDataFrame([("Positive", ["good"])] * 6 + [("Negative", ["bad"])] * 6,
                                  "Category string, words array<string>")
    model = tm.fit_text_model(train)
    rows = spark.createDataFrame([("Stray", ["good"]), ("Positive", ["good"])], "Category string, words array<string>")
    scored = {r.Category: (r.label, r.prediction)
              for r in tm.score(model, rows).withColumn("label", tm.label_of(model)).collect()}
    assert scored["Stray"][0] == -1 and scored["Positive"][0] == scored["Positive"][1]
