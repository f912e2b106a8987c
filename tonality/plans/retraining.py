"""Training jobs that start from new data: raw posts and exports, or newly arrived files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.functions import text
from tonality.ml import metrics
from tonality.ml import text_model as tm
from tonality.ml.model_store import ModelStore
from tonality.operators.resources import load_resources
from tonality.plans import io_jobs, modelling, post_text
from tonality.session import work_path
from tonality.sources import delimited, tables


def raw_to_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Zipped exports and fetched posts to a trained, tested and saved classifier.

    Equal pairs of post_id and text count once, whichever source they come from.
    Posts without tokens are left out.  Under ``out_dir`` lie the malformed
    export records (``exports/quarantine``), the labelled corpus as
    tab-separated text (``corpus``), the held-out rows and the model.
    """
    out_dir = out_dir or work_path(spark, "raw_to_model")
    res = load_resources(spark, data_dir)
    exported = io_jobs.unpack_archives(spark, data_dir, f"{out_dir}/exports")
    fetched = tables.read_table(spark, data_dir, tables.RAW_POSTS)
    versions = (exported.select("post_id", "content").unionByName(fetched.select("post_id", "content"))
                .where("post_id is not null").select("post_id", text.fill_missing("content").alias("content"))
                .distinct())
    corpus = post_text.label_posts(versions, res).select(*tables.LABELLED_COLUMNS).where("tokens <> ''")
    delimited.write_delimited(corpus, f"{out_dir}/corpus")
    corpus = delimited.read_delimited(spark, f"{out_dir}/corpus", tables.LABELLED_SCHEMA)
    size = corpus.agg(F.count(F.lit(1)).alias("corpus_rows"), F.count_distinct("post_id").alias("posts")).first()
    found = size.asDict() | modelling.train_and_test(spark, corpus, out_dir, res)
    return spark.createDataFrame([found], "corpus_rows bigint, posts bigint, train_rows bigint, test_rows bigint, "
                                          "majority_share double, accuracy double, weighted_f1 double")


def refresh_model(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Fit the classifier anew with the labelled files that have arrived, and use the better model.

    Version 1 of ``store`` (by default that of :func:`tonality.plans.modelling.model_store`)
    is the current model; an empty store gets the default model first.  Both models score the same held-out rows, on which neither was
    trained; a class that a model doesn't know counts as wrong.  The current model is kept
    on a tie.  A better one is saved as a new version.  The kept version is put into use,
    and streams that follow the store take it up with their next batch.
    """
    store = store or modelling.model_store(spark, data_dir)
    if store.version_in_use() is None:
        model, path = modelling.trained_model(spark, data_dir)
        store.use(store.save(model, tm.load_resources_beside(spark, path)))
    train = modelling.training_frame(spark, data_dir).select("Category", "words")
    arrived = (tables.read_table(spark, data_dir, tables.INCOMING_POSTS).dropna()
               .dropDuplicates(["file_seq", "line_no"]))
    both = train.unionByName(modelling.with_words(arrived).select("Category", "words"))
    current, resources = store.load(1)
    models = {"current": (current, train), "refreshed": (tm.fit_text_model(both), both)}

    held = modelling.held_out_frame(spark, data_dir)
    found = {name: metrics.metrics_dict(tm.score(model, held).withColumn("label", tm.label_of(model)))
             for name, (model, _) in models.items()}
    better = (found["refreshed"]["weighted_f1"] or 0) > (found["current"]["weighted_f1"] or 0)
    kept = "refreshed" if better else "current"
    store.use(store.save(models[kept][0], resources) if better else 1)
    return spark.createDataFrame(
        [(name, rows.count(), found[name]["accuracy"], found[name]["weighted_f1"], name == kept)
         for name, (_, rows) in models.items()],
        "model string, train_rows bigint, accuracy double, weighted_f1 double, kept boolean")
