"""The sentiment text model: label index, vocabulary, IDF and logistic regression.

One ``Pipeline`` holds every fitted stage so training, batch scoring and the
stream apply exactly the same transformation.  Its fitted form contains only
stock MLlib models and saves and loads normally; the text-preparation
resources (stop words, lemmas) are saved beside it so a scoring job prepares
words the way the model was trained.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, RegexTokenizer, StringIndexer, StringIndexerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.ml.features import MIN_DF, VOCAB_SIZE, RankedVocabulary
from tonality.operators.resources import Resources, read_saved_resources, save_resources

REG_PARAM = 0.01
ELASTIC_NET_PARAM = 0.0
MAX_ITER = 100
TOLERANCE = 1e-6


@dataclass(frozen=True)
class ModelSettings:
    reg_param: float = REG_PARAM
    elastic_net_param: float = ELASTIC_NET_PARAM
    max_iter: int = MAX_ITER
    tol: float = TOLERANCE
    vocab_size: int = VOCAB_SIZE
    min_df: int = MIN_DF


def label_indexer() -> StringIndexer:
    # frequencyDesc orders equal counts alphabetically.
    return StringIndexer(inputCol="Category", outputCol="label", stringOrderType="frequencyDesc")


def feature_stages(settings: ModelSettings = ModelSettings(), tokenize_inside: bool = False) -> list:
    stages = []
    if tokenize_inside:
        stages.append(RegexTokenizer(inputCol="tokens", outputCol="words", pattern=" ", gaps=True,
                                     toLowercase=False, minTokenLength=1))
    stages.append(RankedVocabulary(inputCol="words", outputCol="cv", vocabSize=settings.vocab_size,
                                   minDF=settings.min_df))
    stages.append(IDF(inputCol="cv", outputCol="features", minDocFreq=settings.min_df))
    return stages


def classifier(settings: ModelSettings = ModelSettings()) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                              regParam=settings.reg_param, elasticNetParam=settings.elastic_net_param,
                              maxIter=settings.max_iter, tol=settings.tol, fitIntercept=True,
                              standardization=True)


def text_pipeline(settings: ModelSettings = ModelSettings(), tokenize_inside: bool = False) -> Pipeline:
    """Label index, (tokenizer,) vocabulary, IDF, logistic regression."""
    return Pipeline(stages=[label_indexer(), *feature_stages(settings, tokenize_inside), classifier(settings)])


def fit_text_model(train: DataFrame, settings: ModelSettings = ModelSettings(),
                   tokenize_inside: bool = False) -> PipelineModel:
    """Fit the pipeline on training rows (``Category`` and ``words`` or ``tokens``)."""
    cached = train.select("Category", "tokens" if tokenize_inside else "words").persist()
    try:
        return text_pipeline(settings, tokenize_inside).fit(cached)
    finally:
        cached.unpersist()


def labels_of(model: PipelineModel) -> list[str]:
    return list(model.stages[0].labelsArray[0])


def label_of(model: PipelineModel, category: str = "Category") -> Column:
    """Class index of a stored category; -1, which no prediction equals, when the model doesn't know it."""
    names = F.array(*[F.lit(x) for x in labels_of(model)])
    return (F.array_position(names, F.col(category)) - 1).cast("double")


def predicted_category(model: PipelineModel, prediction: str = "prediction") -> Column:
    """Label name of a predicted class index."""
    names = F.array(*[F.lit(x) for x in labels_of(model)])
    return F.element_at(names, F.col(prediction).cast("int") + 1)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply the fitted feature and regression stages to rows with ``words``.

    The label-index stage is only needed for training, so it is skipped:
    arriving rows are scored whatever their stored label, and other columns
    (such as a stored ``Category``) pass through untouched.
    """
    stages = [s for s in model.stages if not isinstance(s, StringIndexerModel)]
    return PipelineModel(stages=stages).transform(rows)


def save_model(spark: SparkSession, model: PipelineModel, path: str, res: Resources | None = None) -> None:
    """Save the fitted unit (overwriting) and, if given, its preparation resources."""
    model.write().overwrite().save(f"{path}/model")
    if res is not None:
        save_resources(spark, res, f"{path}/resources")


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(f"{path}/model")


def load_resources_beside(spark: SparkSession, path: str) -> Resources:
    return read_saved_resources(spark, f"{path}/resources")
