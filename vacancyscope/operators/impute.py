"""Fill in missing experience levels from vacancy titles.

A multinomial Naive Bayes model is trained on the vacancies that carry an
experience name, using word counts of the title (lower-cased, split on
anything that is not a letter or digit, hashed into a fixed number of
features) and predicts one of the seen labels for the vacancies without
one.  Seniority words in titles (junior, senior, lead and their Russian
counterparts) carry most of the signal.

Training is Spark ML's distributed aggregation of per-label feature counts;
prediction applies the fitted model inside the JVM, row by row, with a
model whose size is fixed by ``labels x features``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18
TOKEN_PATTERN = r"[^\p{L}\p{N}]+"


def _labelled(vacancies: DataFrame) -> DataFrame:
    return vacancies.where(F.col("experience").isNotNull() & F.col("experience")["name"].isNotNull())


def _unlabelled(vacancies: DataFrame) -> DataFrame:
    return vacancies.where(F.col("experience").isNull() | F.col("experience")["name"].isNull())


def _text(df: DataFrame) -> DataFrame:
    return df.withColumn("_text", F.coalesce(F.col("name"), F.lit("")))


def fit_experience_model(labelled: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    """Fit the title-based model on vacancies with an experience name."""
    train = _text(labelled).withColumn("_label", F.col("experience")["name"])
    stages = [
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=TOKEN_PATTERN,
                       toLowercase=True, minTokenLength=1),
        HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=FEATURES),
        StringIndexer(inputCol="_label", outputCol="_label_index", stringOrderType="frequencyDesc"),
        NaiveBayes(featuresCol="_features", labelCol="_label_index", predictionCol="_prediction",
                   smoothing=smoothing, modelType="multinomial"),
    ]
    return Pipeline(stages=stages).fit(train)


def predict_experience(model: PipelineModel, vacancies: DataFrame) -> DataFrame:
    """``id, predicted``: the model's label for each of ``vacancies``."""
    labels = model.stages[2].labels
    scored = model.transform(_text(vacancies).withColumn("_label", F.lit(labels[0])))
    named = IndexToString(inputCol="_prediction", outputCol="predicted", labels=labels).transform(scored)
    return named.select("id", "predicted")


def impute_experience_level(vacancies: DataFrame) -> DataFrame:
    """Predicted experience names for every vacancy that lacks one."""
    model = fit_experience_model(_labelled(vacancies))
    return predict_experience(model, _unlabelled(vacancies))


def holdout_accuracy(vacancies: DataFrame, folds: int = 5) -> tuple[float, float]:
    """Accuracy on the labelled vacancies with ``id % folds == 0``, trained on the rest.

    Returns ``(model accuracy, accuracy of always predicting the most
    frequent training label)``.
    """
    labelled = _labelled(vacancies)
    held = F.pmod(F.col("id"), F.lit(folds)) == 0
    model = fit_experience_model(labelled.where(~held))
    test = labelled.where(held)
    pred = predict_experience(model, test).join(
        test.select("id", F.col("experience")["name"].alias("truth")), "id")
    majority = model.stages[2].labels[0]
    row = pred.agg(F.avg((F.col("predicted") == F.col("truth")).cast("double")).alias("acc"),
                   F.avg((F.col("truth") == F.lit(majority)).cast("double")).alias("base")).first()
    return row["acc"], row["base"]
