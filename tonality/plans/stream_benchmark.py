"""How stream latency grows with the size of the arriving files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.ml import text_model as tm
from tonality.operators import numbering
from tonality.plans import labelled, modelling
from tonality.session import work_path
from tonality.sources import delimited
from tonality.streaming import classify

SIZES = (1, 10, 50, 100, 200, 500)


def latency_benchmark(spark: SparkSession, data_dir: str, out_dir: str | None = None, sizes: Sequence[int] = SIZES,
                      files: int = 20) -> DataFrame:
    """Mean latencies of the stream classifier for files of each size.

    For each size, a seeded sample of held-out rows is written as ``files`` files of
    that many rows, or of fewer where rows run out, and streamed file by file.
    """
    out_dir = out_dir or work_path(spark, "latency_benchmark")
    model, path = modelling.trained_model(spark, data_dir)
    resources = tm.load_resources_beside(spark, path)
    modelling.numbered_sample(labelled.held_out_rows(spark, data_dir), max(sizes) * files).write.mode(
        "overwrite").parquet(f"{out_dir}/sample")
    sample = spark.read.parquet(f"{out_dir}/sample")
    total = sample.count()

    def measured(size: int) -> DataFrame:
        folder, rows = f"{out_dir}/size-{size}", min(total, size * files)
        chunk = numbering.balanced_chunk_of(F.col("_rn"), rows, files).alias("file_seq")
        delimited.write_delimited(
            sample.where(F.col("_rn") <= rows).select("rawData", "tokens", "sentiment", "Category", chunk)
            .repartition(files, "file_seq"), f"{folder}/arrivals", partition_by=["file_seq"])
        run = classify.ScoringRun(model, resources, f"{folder}/scored", run_id=f"size-{size}", batch_size=size,
                                  file_pattern=r"file_seq=(\d+)/", at_once=1, together=1)
        classify.run_to_completion(run.start(spark, f"{folder}/arrivals/file_seq=*", work_path(spark, "benchmark_ckpt")))
        return run.metrics(spark)

    return (reduce(DataFrame.unionByName, [measured(size) for size in sizes]).groupBy("batch_size").agg(
        F.count(F.lit(1)).alias("files"), F.sum("rows_in_batch").alias("rows"),
        F.avg("preprocessing_latency_ms").alias("mean_preprocessing_ms"),
        F.avg("prediction_latency_ms").alias("mean_prediction_ms"),
        F.avg("total_latency_ms").alias("mean_total_ms")))
