"""Classify new product listings into top-level categories."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.text import words
from tallyard.models import lifecycle
from tallyard.operators.joins import lookup_join
from tallyard.plans.catalogue.sales import find_category_ancestors
from tallyard.sources.scratch import materialize
from tallyard.sources.store import Store
from tallyard.sources.tables import load

NUM_WORD_FEATURES = 2**17


def product_category_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2023, 8, 1),
) -> DataFrame:
    """Return the predicted and actual root category of each product listed on or after the cutoff.

    Trains complement naive Bayes on the titles of earlier listings. Unlike multinomial naive Bayes,
    it does not favour majority classes on small training sets. Tokens are hashed, so there is no
    vocabulary limit. A title with no tokens is assigned the most frequent root category.
    """
    store = Store(spark, out_dir)
    roots_df = find_category_ancestors(load(spark, data_dir, "categories")).where(
        "is_root"
    )
    listings_df = materialize(
        lookup_join(load(spark, data_dir, "products"), roots_df, "category_id").select(
            "sku",
            "listed_on",
            F.col("ancestor").alias("actual_root"),
            words("title").alias("words"),
        )
    )
    is_before_cutoff = F.col("listed_on") < cutoff
    train_df = listings_df.where(is_before_cutoff & F.col("actual_root").isNotNull())
    model = lifecycle.fit_and_save_model(
        store,
        train_df.select("words", F.col("actual_root").cast("string").alias("root")),
        StringIndexer(inputCol="root", outputCol="label"),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_WORD_FEATURES,
            binary=True,
        ),
        NaiveBayes(modelType="complement"),
    )
    indexer, vectorizer, classifier = model.stages
    predicted_root = F.lit(list(indexer.labelsArray[0]))[
        F.col("prediction").cast("int")
    ].cast("long")
    scored_df = classifier.transform(
        vectorizer.transform(listings_df.where(~is_before_cutoff))
    )
    predictions_df = lifecycle.save_predictions(
        store,
        scored_df.select("sku", "actual_root", predicted_root.alias("predicted_root")),
    )
    accuracy = predictions_df.agg(
        F.avg((F.col("predicted_root") == F.col("actual_root")).cast("int"))
    ).first()[0]
    lifecycle.publish(store, "product categories", accuracy=accuracy)
    return predictions_df
