"""Classify and cluster works by their text. Feature hashing keeps model size independent of data size."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_position,
    col,
    get,
    lit,
)

from scholarflow.analytics.subjects import work_fields
from scholarflow.entities import WORKS
from scholarflow.functions.text import tokens
from scholarflow.learning.splits import TRAIN, split_by_id
from scholarflow.operators.columns import with_column_once
from scholarflow.scratch import materialize
from scholarflow.search.indexing import extract_text

N_WORD_FEATURES = 1 << 17
N_TOPIC_WORD_FEATURES = 1 << 15


def classify_fields(
    works: DataFrame,
    concepts: DataFrame,
    smoothing: float = 0.1,
    hashed_words: int = N_WORD_FEATURES,
) -> DataFrame:
    """Train a classifier on titles and abstracts, and predict a field of study for every work.

    Returns ``(id, split, field_id, predicted_field)``. The model is complement naive Bayes (Rennie et al.,
    2003), which is robust to class imbalance. Training only sums counts, so results are deterministic.
    A work without text gets the majority class; if there are no training rows, predictions are null.
    The model has ``hashed_words`` weights per field, regardless of the number of works.
    """
    tokenized = works.select(
        "id", array_distinct(tokens(extract_text(works, WORKS.texts))).alias("words")
    )
    labelled = tokenized.join(work_fields(works, concepts), "id", "left")
    examples = materialize(labelled.withColumn("split", split_by_id(col("field_id"))))
    is_training = col("split") == TRAIN
    class_counts = dict(
        examples.filter(is_training).groupBy("field_id").count().collect()
    )
    fields = sorted(class_counts, key=lambda field: (-class_counts[field], field))
    output_cols = ["id", "split", "field_id"]
    if not fields:
        return examples.select(
            *output_cols, lit(None).cast("string").alias("predicted_field")
        )

    hashed = HashingTF(
        inputCol="words", outputCol="features", numFeatures=hashed_words
    ).transform(examples)
    training = hashed.filter(is_training).withColumn(
        "label", array_position(lit(fields), col("field_id")) - 1
    )
    model = NaiveBayes(modelType="complement", smoothing=smoothing).fit(training)
    predicted = get(lit(fields), col("prediction").cast("int"))
    return model.transform(hashed).select(
        *output_cols, predicted.alias("predicted_field")
    )


def cluster_topics(
    works: DataFrame, n_topics: int = 12, iterations: int = 20, seed: int = 1
) -> DataFrame:
    """Return ``(id, topic)`` for works with an abstract, using spherical k-means on TF-IDF vectors."""
    abstracts = with_column_once(
        works, "text", extract_text(works, ["abstract"])
    ).filter(col("text") != "")
    tokenized = materialize(abstracts.select("id", tokens("text").alias("words")))
    if len(tokenized.select("id").take(2)) < 2:
        return tokenized.select("id", lit(0).alias("topic"))

    # Cosine distance is undefined for a zero vector, so append an empty token and add an epsilon to the IDF weights.
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="counts",
        numFeatures=N_TOPIC_WORD_FEATURES,
        binary=True,
    )
    counts = hashing_tf.transform(
        tokenized.withColumn("words", array_append("words", ""))
    )
    idf_weights = IDF(inputCol="counts", minDocFreq=2).fit(counts).idf + 1e-6
    vectors = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="counts", outputCol="features"
    ).transform(counts)
    kmeans = KMeans(
        k=n_topics,
        maxIter=iterations,
        seed=seed,
        distanceMeasure="cosine",
        predictionCol="topic",
    )
    return kmeans.fit(vectors).transform(vectors).select("id", "topic")
