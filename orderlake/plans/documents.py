"""Document jobs: text intake without a model, the type model, and model request building."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import context, extraction, responses, textintake, typemodel
from orderlake.plans.gold import customers_unique, products_unique
from orderlake.plans.intake import raw_answers
from orderlake.sources.tables import read_table


def inbound(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "inbound_documents")


def past_types(spark: SparkSession, folder: str) -> DataFrame:
    """Request type of each document that the extraction model has answered."""
    return typemodel.answer_labels(responses.parse_answers(responses.latest_answers(raw_answers(spark, folder))))


def calibration(spark: SparkSession, folder: str) -> IsotonicRegressionModel | None:
    """How far labels from document text agree with past answers, by their confidence."""
    labelled = textintake.classify_documents(inbound(spark, folder), textintake.keyword_table(spark))
    return textintake.calibrate(labelled, past_types(spark, folder))


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Request type of each inbound document from its text, and how likely it is right."""
    return textintake.classify_documents(inbound(spark, folder), textintake.keyword_table(spark), calibration(spark, folder))


def extract_order_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Customer, reference, date, notes and line items read from each document's text."""
    return textintake.extract_order_fields(inbound(spark, folder))


def document_text_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Typed extraction records from document text, matched and priced against the catalog."""
    return textintake.document_text_intake(inbound(spark, folder), textintake.keyword_table(spark),
                                           products_unique(spark, folder), calibration(spark, folder))


def document_type_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted request type per document from a model trained on past answers.

    Documents whose id ends in '0' are held out from training.
    """
    labels = past_types(spark, folder)
    held_out = F.col("document_id").endswith("0")
    return typemodel.document_type_model(inbound(spark, folder), labels, held_out)


def document_context(spark: SparkSession, folder: str) -> DataFrame:
    """The master rows that each document may concern, for its extraction call."""
    return context.document_context(inbound(spark, folder), customers_unique(spark, folder),
                                    products_unique(spark, folder))


def master_context(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog and customer master rendered as the text blocks handed to a model."""
    return extraction.master_context(read_table(spark, folder, "customer_master"),
                                     read_table(spark, folder, "product_catalog"))
