"""Vocabulary, term counts and IDF for the text classifier.

``CountVectorizer`` breaks ties at the vocabulary cap arbitrarily.  The
:class:`RankedVocabulary` estimator fits the same model with a deterministic
rule: terms in at least ``minDF`` rows, ranked by total count descending and
then by term (code points), top ``vocabSize``.  Its ``fit`` returns the stock
``CountVectorizerModel``, so fitted pipelines save and load like any other.

The vocabulary is counted with one explode and one hash aggregation (map-side
partial counts first); only the ranked top ``vocabSize`` terms reach the
driver, which is the size of the model itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCAB_SIZE = 30000
MIN_DF = 5


def term_hits(df: DataFrame, words: str = "words", keep: Sequence[str] = ()) -> DataFrame:
    """One row per word of each row: ``keep``, ``term``, and ``first``, which is 1 once per row and term.

    Words are sorted within their row, so that equal ones are neighbours and a
    long text costs little more a word than a short one.
    """
    ordered = df.select(*keep, F.array_sort(words).alias("_ordered"))
    flagged = F.transform("_ordered", lambda t, i: F.struct(
        t.alias("term"), F.when(t == F.get("_ordered", i - 1), 0).otherwise(1).alias("first")))
    return ordered.select(*keep, F.explode(flagged).alias("_hit")).select(*keep, "_hit.term", "_hit.first")


def term_statistics(df: DataFrame, words: str = "words") -> DataFrame:
    """Per term: ``total`` occurrences and ``df`` (rows containing it), repeats kept."""
    return term_hits(df, words).groupBy("term").agg(F.count(F.lit(1)).alias("total"), F.sum("first").alias("df"))


def ranked_terms(df: DataFrame, words: str, vocab_size: int, min_df: int) -> list:
    """The ``vocab_size`` most frequent terms of the rows, ties by term, as (term, total, df)."""
    return top_terms(term_statistics(df, words), vocab_size, min_df)


def top_terms(statistics: DataFrame, vocab_size: int = VOCAB_SIZE, min_df: int = MIN_DF) -> list:
    """The ``vocab_size`` most frequent of (term, total, df) with a df of ``min_df`` or more, ties by term.

    Terms are counted by their total first, to find the total at which the
    vocabulary is full; only terms that reach it are sorted and collected.
    """
    stats = statistics.where(F.col("df") >= min_df).persist()
    try:
        least = found = 0
        for total, terms in sorted(stats.groupBy("total").count().collect(), reverse=True):
            found += terms
            if found >= vocab_size:
                least = total
                break
        return (stats.where(F.col("total") >= least).orderBy(F.desc("total"), F.asc("term"))
                .limit(vocab_size).collect())
    finally:
        stats.unpersist()


def vocabulary_frame(df: DataFrame, words: str = "words", vocab_size: int = VOCAB_SIZE,
                     min_df: int = MIN_DF) -> DataFrame:
    """Ranked vocabulary: term, idx (0-based rank), total, df."""
    rows = [(r["term"], i, r["total"], r["df"]) for i, r in enumerate(ranked_terms(df, words, vocab_size, min_df))]
    return df.sparkSession.createDataFrame(rows, "term string, idx int, total bigint, df bigint")


def fit_vocabulary(df: DataFrame, words: str = "words", vocab_size: int = VOCAB_SIZE,
                   min_df: int = MIN_DF) -> list[str]:
    return [r["term"] for r in ranked_terms(df, words, vocab_size, min_df)]


def statistics_without_folds(df: DataFrame, folds: int, fold: str = "fold", words: str = "words") -> DataFrame:
    """Per term: ``total_f`` and ``df_f`` over the rows outside fold f, for each of ``folds`` folds.

    The words are counted once for all folds; a fold's own counts are subtracted from the sum.
    """
    hits = term_hits(df, words, [fold])
    inside = [F.col(fold) == f for f in range(folds)]
    counted = hits.groupBy("term").agg(
        F.count(F.lit(1)).alias("total"), F.sum("first").alias("df"),
        *[F.count_if(here).alias(f"own_total_{f}") for f, here in enumerate(inside)],
        *[F.sum(F.when(here, F.col("first")).otherwise(0)).alias(f"own_df_{f}") for f, here in enumerate(inside)])
    return counted.select("term", *[(F.col(c) - F.col(f"own_{c}_{f}")).alias(f"{c}_{f}")
                                    for f in range(folds) for c in ("total", "df")])


class RankedVocabulary(Estimator, HasInputCol, HasOutputCol):
    """Fit a term-count vocabulary with deterministic ranking (see module docstring)."""

    vocabSize = Param(Params._dummy(), "vocabSize", "maximum vocabulary size",
                      typeConverter=TypeConverters.toInt)
    minDF = Param(Params._dummy(), "minDF", "minimum number of rows a term must appear in",
                  typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol: str = "words", outputCol: str = "cv", vocabSize: int = VOCAB_SIZE,
                 minDF: int = MIN_DF):
        super().__init__()
        self._setDefault(vocabSize=VOCAB_SIZE, minDF=MIN_DF)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> CountVectorizerModel:
        vocab = fit_vocabulary(dataset, self.getInputCol(), self.getOrDefault(self.vocabSize),
                               self.getOrDefault(self.minDF))
        if not vocab:
            raise ValueError("no term reaches the minimum document frequency; vocabulary is empty")
        return CountVectorizerModel.from_vocabulary(vocab, inputCol=self.getInputCol(),
                                                    outputCol=self.getOutputCol())


def idf_of(df_col: F.Column, n_rows: int, min_doc_freq: int = MIN_DF) -> F.Column:
    """``ln((N + 1) / (df + 1))``, or 0 below ``min_doc_freq``."""
    return F.when(df_col < min_doc_freq, F.lit(0.0)).otherwise(
        F.log((F.lit(n_rows) + 1.0) / (df_col + 1.0)))
