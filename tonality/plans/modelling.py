"""Training, evaluation, tuning and batch scoring of the sentiment classifier.

Training rows are the complete labelled rows on the train side of the seeded
split; the held-out rows are the test side.  Words are the stored tokens split
at spaces.  The model is the pipeline of :mod:`tonality.ml.text_model`.

Model-sized results (vocabulary, coefficients, metrics) are the only things
brought to the driver; scoring, counting and evaluation stay distributed.
"""

from __future__ import annotations

import math
from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonality.functions import sentiment, text
from tonality.ml import features, metrics
from tonality.ml import text_model as tm
from tonality.ml.model_store import ModelStore
from tonality.operators import numbering, posts, splits
from tonality.operators.resources import Resources, load_resources
from tonality.plans import labelled as lb
from tonality.plans.post_text import prepared_words
from tonality.session import work_path
from tonality.sources import delimited, tables
from tonality.sources.storage import folder_state

GRID = [(0.01, 0.0), (0.01, 0.5), (0.01, 1.0), (0.1, 0.0), (0.1, 0.5), (0.1, 1.0)]

_stores: dict[tuple[str, ...], ModelStore] = {}


def with_words(df: DataFrame) -> DataFrame:
    return df.withColumn("words", text.split_tokens("tokens"))


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_words(lb.training_rows(spark, data_dir))


def held_out_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_words(lb.held_out_rows(spark, data_dir))


def model_store(spark: SparkSession, data_dir: str) -> ModelStore:
    """The store of a data folder's models.  Version 1 is the default model fitted on the training rows.

    It is made once per session for a state of the labelled rows and word lists; when they
    are written anew, the next call fits a new model in a new store.
    """
    sources = [folder_state(spark, tables.table_path(data_dir, name))
               for name in (tables.LABELLED_POSTS, tables.LEMMAS, tables.STOP_WORDS)]
    key = (spark.sparkContext.applicationId, data_dir, *sources)
    if key not in _stores:
        store = ModelStore(spark, work_path(spark, "text_models"))
        model = tm.fit_text_model(training_frame(spark, data_dir))
        store.use(store.save(model, load_resources(spark, data_dir, scoring=False)))
        _stores[key] = store
    return _stores[key]


def trained_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, str]:
    """The default model fitted on the training rows, and where it is saved."""
    path = model_store(spark, data_dir).path(1)
    return tm.load_model(path), path


# --- features --------------------------------------------------------------

def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked vocabulary of the training rows: term, idx, total, df."""
    return features.vocabulary_frame(training_frame(spark, data_dir))


_TRAIN_WORDS_CTE = f"""
_tr AS (SELECT row_number() OVER () AS rk, post_id,
               list_filter(string_split(tokens, ' '), lambda x: x <> '') AS w FROM ({lb._TRAIN_SQL})),
_tt AS (SELECT rk, unnest(w) AS term FROM _tr),
_stats AS (SELECT term, count(*) AS total, count(DISTINCT rk) AS df FROM _tt GROUP BY term),
_vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY total DESC, term ASC) - 1 AS INTEGER) AS idx, total, df
  FROM _stats WHERE df >= 5 QUALIFY idx < 30000
)"""

VOCABULARY_SQL = f"WITH {_TRAIN_WORDS_CTE.strip()} SELECT term, idx, total, df FROM _vocab"


def _counts_of(spark: SparkSession, data_dir: str, terms: DataFrame) -> DataFrame:
    # The vocabulary has a size cap, so it can be broadcast; its other columns are kept.
    rows = with_words(lb.complete_rows(spark, data_dir).select("post_id", "tokens").distinct())
    return (rows.select("post_id", F.explode("words").alias("term"))
            .join(F.broadcast(terms), "term")
            .groupBy("post_id", *terms.columns).agg(F.count(F.lit(1)).alias("tf")))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (post_id, vocabulary term): occurrences in the row's words."""
    return _counts_of(spark, data_dir, vocabulary(spark, data_dir).select("term"))


TERM_COUNTS_SQL = f"""
WITH {_TRAIN_WORDS_CTE.strip()},
_rows AS (SELECT DISTINCT post_id, tokens FROM ({lb.DROP_INCOMPLETE_SQL})),
_t AS (SELECT post_id, unnest(list_filter(string_split(tokens, ' '), lambda x: x <> '')) AS term FROM _rows)
SELECT post_id, term, count(*) AS tf FROM _t WHERE term IN (SELECT term FROM _vocab) GROUP BY 1, 2
"""


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDF of each vocabulary term over the training rows."""
    train = training_frame(spark, data_dir)
    n = train.count()
    vocab = features.vocabulary_frame(train)
    return vocab.select("term", features.idf_of(F.col("df"), n).alias("idf"))


IDF_WEIGHTS_SQL = f"""
WITH {_TRAIN_WORDS_CTE.strip()}
SELECT term, CASE WHEN df < 5 THEN 0.0 ELSE ln(((SELECT count(*) FROM _tr) + 1.0) / (df + 1.0)) END AS idf
FROM _vocab
"""


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """tf x idf per (post_id, term), no length normalisation."""
    counts = _counts_of(spark, data_dir, idf_weights(spark, data_dir))
    return counts.select("post_id", "term", (F.col("tf") * F.col("idf")).alias("weight"))


TFIDF_SQL = f"""
WITH {_TRAIN_WORDS_CTE.strip()},
_idf AS (SELECT term, CASE WHEN df < 5 THEN 0.0 ELSE ln(((SELECT count(*) FROM _tr) + 1.0) / (df + 1.0)) END AS idf
         FROM _vocab),
_rows AS (SELECT DISTINCT post_id, tokens FROM ({lb.DROP_INCOMPLETE_SQL})),
_t AS (SELECT post_id, unnest(list_filter(string_split(tokens, ' '), lambda x: x <> '')) AS term FROM _rows),
_tf AS (SELECT post_id, term, count(*) AS tf FROM _t WHERE term IN (SELECT term FROM _vocab) GROUP BY 1, 2)
SELECT DISTINCT _tf.post_id, _tf.term, _tf.tf * _idf.idf AS weight FROM _tf JOIN _idf USING (term)
"""


# --- model -----------------------------------------------------------------

def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted coefficients: one row per (class, term) and one intercept per class."""
    model, _ = trained_model(spark, data_dir)
    vocab = model.stages[1].vocabulary
    lr = model.stages[-1]
    matrix = lr.coefficientMatrix.toArray()
    intercepts = lr.interceptVector.toArray()
    rows = []
    for k in range(matrix.shape[0]):
        rows.extend((float(k), vocab[j], float(matrix[k, j])) for j in range(matrix.shape[1]))
        rows.append((float(k), None, float(intercepts[k])))
    return spark.createDataFrame(rows, "label double, term string, coefficient double")


def predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Scored rows with ``probability`` as an array, ``prediction`` and ``predicted_category``."""
    scored = tm.score(model, rows)
    return scored.withColumn("predicted_category", tm.predicted_category(model))


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities, predicted index and label of each distinct held-out row."""
    model, _ = trained_model(spark, data_dir)
    held = held_out_frame(spark, data_dir).distinct()
    scored = predictions(model, held).withColumn("_p", vector_to_array("probability"))
    k = len(tm.labels_of(model))
    return scored.select("post_id", *[F.col("_p")[i].alias(f"prob_{i}") for i in range(k)],
                         "prediction", "predicted_category")


def held_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows (repeats kept) with label and prediction."""
    model, _ = trained_model(spark, data_dir)
    held = held_out_frame(spark, data_dir)
    labels = tm.labels_of(model)
    label_of = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("Category")) - 1
    return predictions(model, held).withColumn("label", label_of.cast("double"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 on the held-out rows."""
    return metrics.classification_metrics(held_out_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows per (true Category, predicted category)."""
    return (held_out_predictions(spark, data_dir).groupBy("Category", "predicted_category")
            .agg(F.count(F.lit(1)).alias("rows")))


def misleading_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms in wrongly scored held-out rows, by how far they speak for the wrong class.

    ``pull`` adds up occurrences * idf * (coefficient of the predicted class less
    that of the true one); ``rows`` counts the rows with the term.
    """
    model, _ = trained_model(spark, data_dir)
    _, vectorizer, idf, regression = model.stages
    # One row per vocabulary term, which has a size cap.
    weights = spark.createDataFrame(
        [(term, [float(c * weight) for c in by_class]) for term, weight, by_class in
         zip(vectorizer.vocabulary, idf.idf.toArray(), regression.coefficientMatrix.toArray().T)],
        "term string, weights array<double>")
    wrong = held_out_predictions(spark, data_dir).where("label >= 0 and label <> prediction")
    hits = features.term_hits(wrong, "words", ["Category", "predicted_category", "label", "prediction"])
    pull = F.get("weights", F.col("prediction").cast("int")) - F.get("weights", F.col("label").cast("int"))
    return (hits.join(F.broadcast(weights), "term").groupBy("Category", "predicted_category", "term")
            .agg(F.sum("first").alias("rows"), F.sum(pull).alias("pull")))


def train_evaluate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on the train side, export the held-out rows, evaluate them, save the model."""
    out_dir = out_dir or work_path(spark, "train_evaluate")
    found = train_and_test(spark, lb.complete_rows(spark, data_dir), out_dir,
                           load_resources(spark, data_dir, scoring=False))
    schema = ("train_rows bigint, test_rows bigint, majority_share double, accuracy double, "
              "weighted_precision double, weighted_recall double, weighted_f1 double")
    return spark.createDataFrame([found], schema)


def train_and_test(spark: SparkSession, complete: DataFrame, out_dir: str, resources: Resources) -> dict:
    """Split labelled rows, fit and save a model on one side and measure it on the other.

    Held-out rows are written to ``out_dir`` and read back before they are scored.
    """
    train = with_words(splits.train_rows(complete))
    held = splits.test_rows(complete)
    delimited.write_delimited(held, f"{out_dir}/held_out", sep="\t")
    model = tm.fit_text_model(train)
    tm.save_model(spark, model, out_dir, resources)
    exported = with_words(delimited.read_delimited(spark, f"{out_dir}/held_out", tables.LABELLED_SCHEMA))
    labels = tm.labels_of(model)
    label_of = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("Category")) - 1
    scored = predictions(model, exported).withColumn("label", label_of.cast("double"))
    m = metrics.metrics_dict(scored)
    shares = exported.groupBy("Category").count().agg(F.sum("count").alias("n"), F.max("count").alias("top")).first()
    return {"train_rows": train.count(), "test_rows": shares["n"] or 0,
            "majority_share": shares["top"] / shares["n"] if shares["n"] else None, **m}


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a fitted model, load it back and score the held-out rows with both."""
    model = tm.fit_text_model(training_frame(spark, data_dir))
    path = work_path(spark, "roundtrip")
    tm.save_model(spark, model, path)
    loaded = tm.load_model(path)
    held = held_out_frame(spark, data_dir)
    a = tm.score(model, held).select("post_id", "words", F.col("prediction").alias("_p0"),
                                     vector_to_array("probability").alias("_q0"))
    b = tm.score(loaded, a).select("post_id", "_p0", "_q0", "prediction",
                                   vector_to_array("probability").alias("_q1"))
    close = F.forall(F.arrays_zip("_q0", "_q1"), lambda z: F.abs(z["_q0"] - z["_q1"]) <= 1e-12)
    return b.select("post_id", "prediction", ((F.col("prediction") == F.col("_p0")) & close).alias("same_prediction"))


def fit_text_model(spark: SparkSession, data_dir: str, tokenize_inside: bool = True) -> DataFrame:
    """Fit the whole text model as one saved unit; list its stages in order."""
    train = lb.training_rows(spark, data_dir)
    if not tokenize_inside:
        train = with_words(train)
    model = tm.fit_text_model(train, tokenize_inside=tokenize_inside)
    path = work_path(spark, "text_model_unit")
    tm.save_model(spark, model, path, load_resources(spark, data_dir, scoring=False))
    kinds = {"StringIndexerModel": "label_index", "RegexTokenizer": "tokenizer",
             "CountVectorizerModel": "vocabulary", "IDFModel": "idf",
             "LogisticRegressionModel": "logistic_regression"}
    stages = tm.load_model(path).stages
    rows = [(i, kinds.get(type(s).__name__, type(s).__name__)) for i, s in enumerate(stages)]
    return spark.createDataFrame(rows, "stage_no int, stage_kind string")


# --- tuning ----------------------------------------------------------------

def fold_featurizers(train: DataFrame, folds: int) -> list[PipelineModel]:
    """Label index, vocabulary and IDF for each fold of ``train``, fitted on its other folds only.

    They equal what the pipeline's own stages learn from those rows, but the words are
    counted once for all folds.
    """
    sizes = train.groupBy("fold", "Category").count().collect()
    statistics = features.statistics_without_folds(train, folds).persist()
    fitted = []
    try:
        for f in range(folds):
            labels: dict[str, int] = {}
            for fold, category, count in sizes:
                if fold != f:
                    labels[category] = labels.get(category, 0) + count
            terms = features.top_terms(statistics.select("term", F.col(f"total_{f}").alias("total"), F.col(f"df_{f}").alias("df")))
            if not terms:
                raise ValueError(f"no term outside fold {f} reaches the minimum document frequency")
            rows = sum(labels.values())
            fitted.append(PipelineModel(stages=[
                StringIndexerModel.from_labels(sorted(labels, key=lambda c: (-labels[c], c)), "Category", "label"),
                CountVectorizerModel.from_vocabulary([t["term"] for t in terms], "words", "cv"),
                ElementwiseProduct(inputCol="cv", outputCol="features", scalingVec=Vectors.dense(
                    [math.log((rows + 1) / (t["df"] + 1)) for t in terms]))]))
    finally:
        statistics.unpersist()
    return fitted


def _fold_scores(train: DataFrame, grid, folds: int, parallelism: int):
    """Weighted F1 of every setting on every fold.

    Validation rows never influence a fold's features.  The regression is fitted for all
    settings on the same cached features, in parallel.
    """
    train = train.select(splits.fold_of("post_id").alias("fold"), "Category", "words").persist()
    scores = {}
    try:
        for f, featurizer in enumerate(fold_featurizers(train, folds)):
            fit_part = train.where(F.col("fold") != f)
            val_part = train.where(F.col("fold") == f)
            fit_feat = featurizer.transform(fit_part).select("label", "features").persist()
            val_feat = (tm.score(featurizer, val_part).select(tm.label_of(featurizer).alias("label"), "features")
                        .persist())

            def run(i, fit_feat=fit_feat, val_feat=val_feat):
                reg, enet = grid[i]
                lr = tm.classifier(tm.ModelSettings(reg_param=reg, elastic_net_param=enet)).fit(fit_feat)
                return i, metrics.metrics_dict(lr.transform(val_feat))["weighted_f1"]

            with ThreadPool(parallelism) as pool:
                for i, f1 in pool.map(run, range(len(grid))):
                    scores[(i, f)] = f1
            fit_feat.unpersist()
            val_feat.unpersist()
    finally:
        train.unpersist()
    return scores


def cross_validate(spark: SparkSession, data_dir: str, folds: int = splits.NUM_FOLDS,
                   parallelism: int = 6) -> DataFrame:
    """Weighted F1 per (setting, fold) and each setting's mean."""
    scores = _fold_scores(training_frame(spark, data_dir), GRID, folds, parallelism)
    rows = []
    for i in range(len(GRID)):
        mean = sum(scores[(i, f)] for f in range(folds)) / folds
        rows.extend((i, f, float(scores[(i, f)]), float(mean)) for f in range(folds))
    return spark.createDataFrame(rows, "setting_no int, fold int, f1 double, mean_f1 double")


def tune_and_train(spark: SparkSession, data_dir: str, folds: int = splits.NUM_FOLDS,
                   parallelism: int = 6) -> DataFrame:
    """Cross-validate the grid, refit the best setting on all training rows, test it."""
    train = training_frame(spark, data_dir)
    scores = _fold_scores(train, GRID, folds, parallelism)
    means = [sum(scores[(i, f)] for f in range(folds)) / folds for i in range(len(GRID))]
    best = max(range(len(GRID)), key=lambda i: (means[i], -i))
    reg, enet = GRID[best]
    model = tm.fit_text_model(train, tm.ModelSettings(reg_param=reg, elastic_net_param=enet))
    tm.save_model(spark, model, work_path(spark, "tuned_model"),
                  load_resources(spark, data_dir, scoring=False))
    held = held_out_frame(spark, data_dir)
    m = metrics.metrics_dict(predictions(model, held).withColumn("label", tm.label_of(model)))
    rows = [(g[0], g[1], float(means[i]), i == best, float(m["accuracy"]), float(m["weighted_f1"]))
            for i, g in enumerate(GRID)]
    return spark.createDataFrame(rows, "reg_param double, elastic_net_param double, mean_f1 double, "
                                       "is_best boolean, test_accuracy double, test_f1 double")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression against multinomial naive Bayes on the same split and features."""
    train = training_frame(spark, data_dir)
    held = held_out_frame(spark, data_dir)
    lr_model, _ = trained_model(spark, data_dir)
    featurizer = Pipeline(stages=[tm.label_indexer(), *tm.feature_stages()]).fit(train)
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0)
    nb_model = nb.fit(featurizer.transform(train))
    lr_scored = tm.score(lr_model, held).withColumn("label", tm.label_of(lr_model))
    nb_scored = nb_model.transform(tm.score(featurizer, held)).withColumn("label", tm.label_of(featurizer))
    rows = []
    for name, scored in (("logistic_regression", lr_scored), ("naive_bayes", nb_scored)):
        m = metrics.metrics_dict(scored)
        rows.append((name, float(m["accuracy"]), float(m["weighted_precision"]),
                     float(m["weighted_recall"]), float(m["weighted_f1"])))
    return spark.createDataFrame(rows, "model string, accuracy double, weighted_precision double, "
                                       "weighted_recall double, weighted_f1 double")


# --- batch scoring of raw posts --------------------------------------------

def score_posts_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify every post (latest fetch) with the saved model; write the predictions."""
    out_dir = out_dir or work_path(spark, "post_predictions")
    model, path = trained_model(spark, data_dir)
    res = tm.load_resources_beside(spark, path)
    raw = posts.spread_for_cpu(tables.read_table(spark, data_dir, tables.RAW_POSTS)
                               .select("post_id", "fetched_at", "content"))
    latest = posts.latest_per_key(raw, "post_id", "fetched_at", ["fetched_at", "content"])
    prepared = latest.select("post_id", prepared_words(F.col("content"), res).alias("words"))
    scored = predictions(model, prepared).select("post_id", "words", "prediction", "predicted_category")
    scored.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def model_lexicon_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per (lexicon Category, model predicted_category), each post once."""
    model, path = trained_model(spark, data_dir)
    prep = tm.load_resources_beside(spark, path)
    scoring = load_resources(spark, data_dir, preparation=False)
    raw = posts.spread_for_cpu(tables.read_table(spark, data_dir, tables.RAW_POSTS)
                               .select("post_id", "fetched_at", "content"))
    latest = posts.latest_per_key(raw, "post_id", "fetched_at", ["fetched_at", "content"])
    scored = sentiment.add_text_score(latest, "content", scoring)
    prepared = scored.select("post_id", sentiment.categorize("score").alias("Category"),
                             prepared_words(F.col("content"), prep).alias("words"))
    labelled_pred = predictions(model, prepared.withColumnRenamed("Category", "_lex"))
    return (labelled_pred.groupBy(F.col("_lex").alias("Category"), "predicted_category")
            .agg(F.count(F.lit(1)).alias("posts")))


# --- held-out shards and stream chunks -------------------------------------

def shard_test_set(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   k: int = lb.SHARDS) -> DataFrame:
    """Cut the held-out rows into k contiguous shards by post_id; one TSV folder per shard.

    The rows are numbered with the distributed numbering and written in one
    partitioned write, so every shard is produced by the same job.
    """
    out_dir = out_dir or work_path(spark, "test_shards")
    held = lb.held_out_rows(spark, data_dir)
    numbered, n = numbering.number_rows(held, ["post_id"])
    sharded = numbered.select(*lb.COLUMNS, numbering.shard_of(F.col("row_num"), n, k).alias("shard"))
    delimited.write_delimited(sharded, out_dir, sep="\t", partition_by=["shard"])
    return (delimited.read_delimited(spark, out_dir, tables.LABELLED_SCHEMA)
            .select(*lb.COLUMNS, F.col("shard").cast("int").alias("shard")))


def numbered_sample(rows: DataFrame, n: int) -> DataFrame:
    """A seeded sample of min(n, rows) rows, numbered from 1 in ``_rn`` in the order it was drawn."""
    # The sample holds at most n rows, so one ordered window over it is bounded.
    order = Window.orderBy(splits.hash_bits("post_id", splits.SAMPLE_SALT), "post_id")
    return splits.sample_exact(rows, n, salt=splits.SAMPLE_SALT).withColumn("_rn", F.row_number().over(order))


def make_stream_chunks(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       n: int = 10000, k: int = lb.SHARDS) -> DataFrame:
    """Seeded sample of n held-out rows split into k balanced chunks, one TSV file each."""
    out_dir = out_dir or work_path(spark, "stream_chunks")
    held = lb.held_out_rows(spark, data_dir)
    numbered = numbered_sample(held, n)
    m = numbered.count()
    chunked = numbered.select(*lb.COLUMNS, numbering.balanced_chunk_of(F.col("_rn"), m, k).alias("chunk"))
    delimited.write_delimited(chunked.repartition(k, "chunk"), out_dir, sep="\t", partition_by=["chunk"])
    return (delimited.read_delimited(spark, out_dir, tables.LABELLED_SCHEMA)
            .select(*lb.COLUMNS, F.col("chunk").cast("int").alias("chunk")))


SHARD_TEST_SET_SQL = f"""
WITH t AS ({lb._TEST_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY post_id) AS rn, count(*) OVER () AS n FROM t)
SELECT post_id, rawData, tokens, sentiment, Category,
       CAST(CASE WHEN n // 20 = 0 THEN 20 ELSE least(ceil(rn / (n // 20)), 20) END AS INTEGER) AS shard
FROM r
"""

MAKE_STREAM_CHUNKS_SQL = f"""
WITH t AS ({lb._TEST_SQL}),
s AS (SELECT * FROM t ORDER BY CAST(('0x' || substr(md5('42:' || CAST(post_id AS VARCHAR)), 1, 8)) AS UBIGINT),
      post_id LIMIT 10000),
r AS (SELECT *, row_number() OVER (ORDER BY CAST(('0x' || substr(md5('42:' || CAST(post_id AS VARCHAR)), 1, 8))
      AS UBIGINT), post_id) AS rn, count(*) OVER () AS m FROM s),
p AS (SELECT *, m // 20 AS q, m % 20 AS rem FROM r)
SELECT post_id, rawData, tokens, sentiment, Category,
       CAST(CASE WHEN rn <= rem * (q + 1) THEN ceil(rn / (q + 1)) ELSE rem + ceil((rn - rem * (q + 1)) / q) END
            AS INTEGER) AS chunk
FROM p
"""
