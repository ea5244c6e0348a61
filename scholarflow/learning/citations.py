"""Predict a work's citation count from features available at publication time."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log1p,
    posexplode,
    when,
)

from scholarflow.functions import links
from scholarflow.learning.splits import TRAIN, split_by_id
from scholarflow.operators.joins import join_skewed
from scholarflow.scratch import materialize

# Target encoding smoothing: each category is treated as having this many extra works at the global mean.
PRIOR_WORKS = 5


def predict_citations(works: DataFrame) -> DataFrame:
    """Return ``(id, split, actual, predicted)`` for every work, on the scale ``ln(1 + citations)``.

    Each categorical value, such as a venue or an author, gets a leave-one-out target encoding computed from the
    *other* training works with that value, so a work's own label never leaks into its features. A ridge regression
    is then fitted on the mean encoding and value count of each feature. Encodings stay in a DataFrame, so the number
    of authors and references is unbounded; only the regression coefficients are collected to the driver.
    """
    categoricals = _categorical_features()
    label = when(col("cited_by_count") >= 0, log1p("cited_by_count"))
    is_training = col("split") == TRAIN
    example_cols = {
        "split": split_by_id(label),
        "actual": label,
        "traits": array(*categoricals.values()),
    }
    examples = materialize(works.withColumns(example_cols).select("id", *example_cols))
    global_mean = examples.filter(is_training).agg(avg("actual")).first()[0]
    output_cols = ["id", "split", "actual"]
    if global_mean is None:
        return examples.select(
            *output_cols, lit(None).cast("double").alias("predicted")
        )

    exploded = (
        examples.select(*output_cols, posexplode("traits").alias("kind", "values"))
        .select(*output_cols, "kind", explode("values").alias("value"))
        .withColumn(
            "own_excess", when(is_training, col("actual") - global_mean).otherwise(0.0)
        )
    )
    category_stats = (
        exploded.filter(is_training)
        .groupBy("kind", "value")
        .agg(F.sum("own_excess").alias("excess"), count("*").alias("n"))
    )
    encoding = (col("excess") - col("own_excess")) / (
        col("n") - is_training.cast("int") + PRIOR_WORKS
    )
    features = {}
    for index, name in enumerate(categoricals):
        is_kind = col("kind") == index
        features[f"{name}_score"] = avg(when(is_kind, coalesce(encoding, lit(0.0))))
        features[f"{name}_count"] = log1p(count_if(is_kind))
    featurized = materialize(
        join_skewed(exploded, category_stats, ["kind", "value"], "left")
        .groupBy(*output_cols)
        .agg(
            *[coalesce(value, lit(0.0)).alias(name) for name, value in features.items()]
        )
    )

    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        featurized
    )
    model = LinearRegression(labelCol="actual", regParam=0.01, solver="normal").fit(
        vectors.filter(is_training)
    )
    return model.transform(vectors).select(
        *output_cols, greatest("prediction", lit(0.0)).alias("predicted")
    )


def _categorical_features() -> dict[str, Column]:
    """Return each categorical feature as a string array. Single-valued features treat null as its own category."""

    def to_singleton_array(value: Column) -> Column:
        return array(coalesce(value.cast("string"), lit("")))

    return {
        "year": to_singleton_array(col("publication_year")),
        "type": to_singleton_array(col("type")),
        "venue": to_singleton_array(links.venue_id()),
        "author": links.author_ids(),
        "institution": links.institution_ids(),
        "concept": links.concept_ids(),
        "source": links.cited_ids(),
    }
