"""Sentiment and topic models for review text."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, Normalizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.text import words
from tallyard.functions.times import timestamp_ntz_lit
from tallyard.models import lifecycle
from tallyard.operators.ranking import get_top_n_per_group
from tallyard.session import get_shuffle_partitions
from tallyard.sources.scratch import materialize
from tallyard.sources.store import Store
from tallyard.sources.tables import load

TOPICS_TABLE = "topics"

NUM_WORD_FEATURES = 2**16
NUM_TOPIC_FEATURES = 2**14
KEYWORDS_PER_TOPIC = 8
# Number of LDA iterations. Each one updates the topics after a full pass over the reviews.
TOPIC_ITERATIONS = 15


def review_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = lifecycle.CUTOFF,
) -> DataFrame:
    """Predict the probability of positive sentiment for each review on or after the cutoff, rated or not.

    Trains a logistic regression on the words of earlier reviews, with 4-5 stars as positive and 1-2 as negative.
    """
    store = Store(spark, out_dir)
    is_positive = F.when(F.col("stars").isin(4, 5), True).when(
        F.col("stars").isin(1, 2), False
    )
    reviews = load(spark, data_dir, "reviews").select(
        "review_id",
        "posted_at",
        is_positive.alias("is_positive"),
        words("review_text").alias("words"),
    )
    is_before_cutoff = F.col("posted_at") < timestamp_ntz_lit(cutoff)
    training_reviews = reviews.where(
        is_before_cutoff & F.col("is_positive").isNotNull()
    )
    model = lifecycle.fit_and_save_model(
        store,
        training_reviews.select(
            "words", F.col("is_positive").cast("double").alias("label")
        ),
        HashingTF(
            inputCol="words",
            outputCol="present",
            numFeatures=NUM_WORD_FEATURES,
            binary=True,
        ),
        # Normalize to unit length so that long reviews carry no more weight than short ones.
        Normalizer(inputCol="present", outputCol="features"),
        # Most words carry no sentiment. Elastic net zeroes their coefficients, which speeds up convergence.
        LogisticRegression(
            family="binomial", regParam=0.02, elasticNetParam=0.5, tol=1e-4
        ),
    )
    scored = model.transform(reviews.where(~is_before_cutoff))
    predictions = lifecycle.save_predictions(
        store,
        scored.select("review_id", "is_positive", lifecycle.positive_probability()),
    )
    lifecycle.publish(
        store,
        "review sentiment",
        auc=lifecycle.compute_roc_auc(predictions, "is_positive"),
    )
    return predictions


def review_topics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, topics: int = 8
) -> DataFrame:
    """Extract review topics with latent Dirichlet allocation (LDA).

    Returns one row per review and `topic`, with the topic's `leading_words` and its `weight` in the review.
    A review's weights sum to 1, and are uniform if it has only stop words. The topics are also written
    to the `topics` table. Feature hashing means that no words are lost to a vocabulary size limit.
    """
    store = Store(spark, out_dir)
    stop_words = F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    terms = F.array_except(words("review_text"), stop_words).alias("terms")
    reviews = load(spark, data_dir, "reviews").repartition(
        get_shuffle_partitions(spark), "review_id"
    )
    reviews = materialize(reviews.select("review_id", terms))
    model = lifecycle.fit_and_save_model(
        store,
        reviews,
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=NUM_TOPIC_FEATURES
        ),
        LDA(
            k=topics,
            seed=0,
            maxIter=TOPIC_ITERATIONS,
            subsamplingRate=1.0,
            learningOffset=0.001,
            docConcentration=[0.5],
            optimizeDocConcentration=False,
        ),
    )
    distribution = F.when(F.array_max("mix") > 0, F.col("mix")).otherwise(
        F.array_repeat(F.lit(1 / topics), topics)
    )
    scored = model.transform(reviews).select(
        "review_id", "terms", vector_to_array("topicDistribution").alias("mix")
    )
    doc_topics = materialize(scored).select(
        "review_id", "terms", F.posexplode(distribution).alias("topic", "weight")
    )
    weights = lifecycle.save_predictions(store, doc_topics.drop("terms"))
    store.replace(TOPICS_TABLE, _get_topic_keywords(doc_topics))
    lifecycle.publish(store, "review topics", reviews=reviews.count())
    with_keywords = weights.join(
        F.broadcast(store.read(TOPICS_TABLE)), "topic", "left"
    ).fillna("", "leading_words")
    return with_keywords.select("review_id", "topic", "weight", "leading_words")


def _get_topic_keywords(doc_topics: DataFrame) -> DataFrame:
    """Return each topic's most distinctive words. Ranking by frequency would give all topics the same words."""
    occurrences = doc_topics.select("topic", "weight", F.explode("terms").alias("word"))
    word_weights = materialize(
        occurrences.groupBy("topic", "word").agg(F.sum("weight").alias("mass"))
    )
    topic_totals = word_weights.groupBy("topic").agg(F.sum("mass").alias("size"))
    probability = F.col("mass") / F.col("size")
    term_score = probability * F.log(
        probability / F.avg(probability).over(Window.partitionBy("word"))
    )
    scored = word_weights.join(F.broadcast(topic_totals), "topic").withColumn(
        "distinction", term_score
    )
    top_words = get_top_n_per_group(
        scored, ["topic"], [F.desc("distinction"), "word"], KEYWORDS_PER_TOPIC, "rank"
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    return top_words.groupBy("topic").agg(
        F.array_join(sorted_words, " ").alias("leading_words")
    )
