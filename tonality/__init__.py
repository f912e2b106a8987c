"""tonality: sentiment analytics for short public posts on Apache Spark.

The library cleans, tokenises and lemmatises post text, labels posts from a
sentiment lexicon, splits and shards datasets reproducibly, builds TF-IDF
features, trains and tunes a logistic-regression classifier, and scores
arriving post files with Structured Streaming while recording per-batch
latency.  Every job is expressed with DataFrame operations and MLlib so the
same code runs in batch and in streaming, on one machine or on a cluster.

Sub-packages:

* ``functions`` – Column -> Column building blocks (cleaning, tokens, scores,
  seeded hashes).
* ``operators`` – DataFrame -> DataFrame building blocks (dedupe, latest row
  per key, distributed row numbers, splits, shards, samples, resources).
* ``sources`` – table, delimited text and zip-archive readers and writers.
* ``ml`` – vocabulary estimator, text-model pipeline, metrics, tuning.
* ``plans`` – the named jobs (one function per job taking ``(spark, data_dir)``).
* ``streaming`` – file-stream scoring, labelling, dedupe and windowed counts.
"""

__all__ = ["functions", "operators", "sources", "ml", "plans", "streaming"]
