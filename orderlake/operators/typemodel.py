"""A request-type classifier learned from past extraction answers.

Spark ML pipeline: regex tokenizer over the document text, hashed term
frequencies, IDF weighting and multinomial logistic regression. Training
and scoring are distributed; the hashed feature space has a fixed size, so
the model does not grow with the vocabulary. Only the text is a feature.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import config
from orderlake.session import cut_lineage

TYPES = ("ordine", "quotazione", "info", "umano", config.PASSTHROUGH_ROUTE)


def answer_labels(parsed_latest: DataFrame) -> DataFrame:
    """Label per document: the latest parsed answer's tipo; unknown types become the passthrough label."""
    ok = parsed_latest.where(F.col("parse_ok"))
    label = F.when(F.col("tipo").isin(*config.KNOWN_ROUTES), F.col("tipo")).otherwise(
        F.lit(config.PASSTHROUGH_ROUTE))
    return ok.select("document_id", label.alias("label"))


def train_type_model(train: DataFrame, num_features: int = 1 << 14, max_iter: int = 20,
                     reg_param: float = 0.01) -> PipelineModel:
    """Fit the pipeline on rows with ``body_text`` and ``label``."""
    stages = [
        StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="keep"),
        RegexTokenizer(inputCol="body_text", outputCol="_tokens", pattern=r"[^\p{L}\p{Nd}]+",
                       toLowercase=True, minTokenLength=2),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="features", minDocFreq=1),
        LogisticRegression(featuresCol="features", labelCol="label_idx", family="multinomial",
                           maxIter=max_iter, regParam=reg_param, elasticNetParam=0.0),
    ]
    fitted = Pipeline(stages=stages).fit(train)
    labels = fitted.stages[0].labels
    decode = IndexToString(inputCol="prediction", outputCol="predicted_tipo", labels=labels)
    return PipelineModel(stages=[*fitted.stages, decode])


def predict_types(model: PipelineModel, docs: DataFrame) -> DataFrame:
    return model.transform(docs).select("document_id", "predicted_tipo")


def document_type_model(docs: DataFrame, labels: DataFrame, held_out) -> DataFrame:
    """Train on labelled documents outside the held-out set and predict every document.

    ``held_out`` is a boolean column expression over ``document_id``; held-out
    labels are never used for training.
    """
    base = cut_lineage(
        docs.select("document_id", F.coalesce(F.col("body_text"), F.lit("")).alias("body_text"))
        .dropDuplicates(["document_id"]).withColumn("held_out", held_out), "type-model-docs")
    # Each fitting stage reads the training set again, so it is written once.
    train = cut_lineage(base.where(~F.col("held_out")).join(labels, "document_id"), "type-model-train")
    model = train_type_model(train)
    return base.join(predict_types(model, base.select("document_id", "body_text")), "document_id").select(
        "document_id", "held_out", "predicted_tipo")
