"""Model features against DuckDB; model behaviour against its own laws."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests import oracle
from tonality.ml import features, metrics
from tonality.ml import text_model as tm
from tonality.ml.model_store import ModelStore
from tonality.operators import splits
from tonality.plans import modelling as md
from tonality.plans import retraining
from tonality.sources import tables

CASES = [
    (md.vocabulary, md.VOCABULARY_SQL),
    (md.term_counts, md.TERM_COUNTS_SQL),
    (md.idf_weights, md.IDF_WEIGHTS_SQL),
    (md.tfidf, md.TFIDF_SQL),
    (md.shard_test_set, md.SHARD_TEST_SET_SQL),
    (md.make_stream_chunks, md.MAKE_STREAM_CHUNKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, medium_dir, job, sql):
    oracle.check(job(spark, medium_dir), sql, medium_dir)


def test_metrics_example(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (2.0, 1.0)], "label double, prediction double")
    m = metrics.metrics_dict(df)
    assert round(m["accuracy"], 6) == 0.5
    assert round(m["weighted_precision"], 6) == 0.583333
    assert round(m["weighted_recall"], 6) == 0.5
    assert round(m["weighted_f1"], 6) == 0.458333


def test_idf_matches_mllib(spark, medium_dir):
    train = md.training_frame(spark, medium_dir)
    ours = dict(md.idf_weights(spark, medium_dir).collect())
    vocab = [r.term for r in md.vocabulary(spark, medium_dir).orderBy("idx").collect()]
    cv = CountVectorizerModel.from_vocabulary(vocab, inputCol="words", outputCol="cv")
    idf = IDF(inputCol="cv", outputCol="f", minDocFreq=5).fit(cv.transform(train)).idf.toArray()
    for term, value in zip(vocab, idf):
        assert math.isclose(ours[term], value, abs_tol=1e-12)


def test_model_laws(spark, medium_dir):
    out = md.train_evaluate(spark, medium_dir).first()
    assert math.isclose(out.weighted_recall, out.accuracy, abs_tol=1e-12)
    assert out.accuracy > out.majority_share
    rows = md.predict(spark, medium_dir).collect()
    for r in rows:
        probs = [r.prob_0, r.prob_1, r.prob_2]
        assert math.isclose(sum(probs), 1.0, abs_tol=1e-9)
        assert r.prediction == float(probs.index(max(probs)))
    assert md.model_roundtrip(spark, medium_dir).where(~F.col("same_prediction")).count() == 0


def test_predictions_follow_coefficients(spark, medium_dir):
    coef = md.train_classifier(spark, medium_dir).collect()
    model, _ = md.trained_model(spark, medium_dir)
    held = md.held_out_frame(spark, medium_dir).limit(50)
    scored = model.transform(held.drop("Category")).select("features", vector_to_array("probability").alias("p"))
    vocab = model.stages[1].vocabulary
    weights = {(r.label, r.term): r.coefficient for r in coef}
    for r in scored.collect():
        feats = r.features
        z = []
        for k in range(3):
            s = weights[(float(k), None)]
            for j, v in zip(feats.indices, feats.values):
                s += weights[(float(k), vocab[j])] * v
            z.append(s)
        mx = max(z)
        e = [math.exp(x - mx) for x in z]
        probs = [x / sum(e) for x in e]
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(probs, r.p))


def test_term_hits_flag_each_term_once_a_row(spark):
    rows = spark.createDataFrame([(1, ["b", "a", "b"]), (2, ["b"]), (3, [])], "id int, words array<string>")
    found = {r.term: (r.total, r.df) for r in features.term_statistics(rows).collect()}
    assert found == {"a": (1, 1), "b": (3, 2)}


def test_misleading_terms_explain_each_wrong_class(spark, medium_dir):
    model, _ = md.trained_model(spark, medium_dir)
    vocabulary, idf, regression = model.stages[1].vocabulary, model.stages[2].idf, model.stages[3].coefficientMatrix
    column, labels = {t: i for i, t in enumerate(vocabulary)}, model.stages[0].labelsArray[0]
    expected = {}
    wrong = md.held_out_predictions(spark, medium_dir).where("label <> prediction and label >= 0").collect()
    for row in wrong:
        for term in set(row.words) & set(column):
            j = column[term]
            pull = row.words.count(term) * idf[j] * (
                regression[int(row.prediction), j] - regression[int(row.label), j])
            rows, total = expected.get((labels[int(row.label)], row.predicted_category, term), (0, 0.0))
            expected[(labels[int(row.label)], row.predicted_category, term)] = (rows + 1, total + pull)
    found = {(r.Category, r.predicted_category, r.term): (r.rows, r.pull)
             for r in md.misleading_terms(spark, medium_dir).collect()}
    assert found.keys() == expected.keys()
    for key, (rows, pull) in expected.items():
        assert found[key] == (rows, pytest.approx(pull, abs=1e-9))


def test_refreshed_model_is_kept_only_when_better(spark, medium_dir, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    found = {r.model: r for r in retraining.refresh_model(spark, medium_dir, store).collect()}
    current, refreshed = found["current"], found["refreshed"]
    assert refreshed.train_rows > current.train_rows == md.training_frame(spark, medium_dir).count()
    assert refreshed.kept == (refreshed.weighted_f1 > current.weighted_f1) and current.kept != refreshed.kept
    # The version that streams take up next is the kept one.
    assert store.version_in_use() == (2 if refreshed.kept else 1)
    assert store.load(store.version_in_use())[0].stages


def test_featurizers_of_all_folds_equal_those_fitted_one_by_one(spark, small_dir):
    train = md.training_frame(spark, small_dir).withColumn("fold", splits.fold_of("post_id"))
    for f, found in enumerate(md.fold_featurizers(train, 3)):
        index, vocabulary, idf = Pipeline(stages=[tm.label_indexer(), *tm.feature_stages()]).fit(
            train.where(F.col("fold") != f)).stages
        assert found.stages[0].labels == index.labels and found.stages[1].vocabulary == vocabulary.vocabulary
        assert list(found.stages[2].getScalingVec()) == pytest.approx(list(idf.idf))


def test_rewritten_labels_lead_to_a_new_model(spark, small_dir, tmp_path):
    for name in ("labelled_posts", "lemmas", "stop_words"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    store = md.model_store(spark, str(tmp_path))
    assert md.model_store(spark, str(tmp_path)) is store
    rows = spark.read.parquet(f"{small_dir}/labelled_posts.parquet").where("post_id % 3 > 0")
    rows.write.mode("overwrite").parquet(f"{tmp_path}/labelled_posts.parquet")
    assert md.model_store(spark, str(tmp_path)) is not store


def test_raw_posts_to_model(spark, medium_dir, tmp_path):
    found = retraining.raw_to_model(spark, medium_dir, str(tmp_path)).first()
    assert found.train_rows + found.test_rows == found.corpus_rows >= found.posts > 0
    assert found.accuracy > found.majority_share
    assert all((tmp_path / part).exists() for part in ("exports/quarantine", "corpus", "held_out", "model"))


@pytest.fixture(scope="module")
def rare_labels_dir(spark, small_dir, tmp_path_factory):
    # The small tables with twenty made-up posts, each the only one of its category.
    folder = tmp_path_factory.mktemp("rare-labels")
    for name in os.listdir(small_dir):
        if name != "labelled_posts.parquet":
            os.symlink(f"{small_dir}/{name}", folder / name)
    posts = tables.read_table(spark, small_dir, tables.LABELLED_POSTS)
    rare = spark.createDataFrame([(-n, "a day", "day", 0.0, f"made-up {n}") for n in range(1, 21)], posts.schema)
    posts.union(rare).write.parquet(f"{folder}/labelled_posts.parquet")
    return str(folder)


def weighted_f1(pairs):
    true, found, right = (Counter(t for t, _ in pairs), Counter(p for _, p in pairs),
                          Counter(t for t, p in pairs if t == p))
    return sum(n * 2 * right[label] / (n + found[label]) for label, n in true.items()) / len(pairs)


def test_tuning_scores_each_fold_with_a_model_of_the_others(spark, rare_labels_dir):
    validated = md.cross_validate(spark, rare_labels_dir).collect()
    assert sorted((r.setting_no, r.fold) for r in validated) == [(i, f) for i in range(6) for f in range(3)]
    reg, elastic = md.GRID[3]
    rows = md.training_frame(spark, rare_labels_dir).withColumn("fold", splits.fold_of("post_id"))
    model = tm.fit_text_model(rows.where("fold <> 1"), tm.ModelSettings(reg_param=reg, elastic_net_param=elastic))
    scored = md.predictions(model, rows.where("fold = 1")).select("Category", "predicted_category").collect()
    f1 = {(r.setting_no, r.fold): r.f1 for r in validated}
    assert f1[3, 1] == pytest.approx(weighted_f1([tuple(r) for r in scored]), abs=1e-6)

    tuned = md.tune_and_train(spark, rare_labels_dir).collect()
    means = [sum(f1[i, f] for f in range(3)) / 3 for i in range(6)]
    assert [r.mean_f1 for r in tuned] == pytest.approx(means, abs=1e-6)
    assert [r.is_best for r in tuned].count(True) == 1
    assert next(r.mean_f1 for r in tuned if r.is_best) == max(r.mean_f1 for r in tuned)


def test_models_are_compared_on_the_same_rows(spark, rare_labels_dir):
    found = {r.model: r for r in md.compare_models(spark, rare_labels_dir).collect()}
    assert found.keys() == {"logistic_regression", "naive_bayes"}
    cells = md.confusion_matrix(spark, rare_labels_dir).collect()
    pairs = [(r.Category, r.predicted_category) for r in cells for _ in range(r.rows)]
    assert len(pairs) == md.held_out_frame(spark, rare_labels_dir).count()
    assert found["logistic_regression"].weighted_f1 == pytest.approx(weighted_f1(pairs))
    assert found["logistic_regression"].accuracy == pytest.approx(sum(t == p for t, p in pairs) / len(pairs))


def test_every_post_is_scored_once(spark, small_dir, tmp_path):
    posts = {r.post_id for r in tables.read_table(spark, small_dir, tables.RAW_POSTS).select("post_id").collect()}
    scored = md.score_posts_batch(spark, small_dir, f"{tmp_path}/scored").collect()
    assert sorted(r.post_id for r in scored) == sorted(posts)
    agreement = md.model_lexicon_agreement(spark, small_dir).collect()
    by_prediction = Counter()
    for r in agreement:
        by_prediction[r.predicted_category] += r.posts
    assert by_prediction == Counter(r.predicted_category for r in scored)


def test_saved_text_model_lists_its_stages(spark, small_dir):
    stages = ["label_index", "tokenizer", "vocabulary", "idf", "logistic_regression"]
    assert [tuple(r) for r in md.fit_text_model(spark, small_dir).orderBy("stage_no").collect()] == list(
        enumerate(stages))
