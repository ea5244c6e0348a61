"""Save and load a fitted host reputation model, so later crawls can be classified without the labelled pages.

    <folder>/suffix, domain, site    the posteriors for each level
    <folder>/priors                  one row with the prior strengths, the overall rate and the suffix rules

All four are Parquet tables written and read by Spark. Only the single priors row passes through the driver.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql.functions import array, from_json, inline, lit

from scholarflow import filesystem
from scholarflow.llm.host_reputation import LEVELS, ReputationModel

_PRIORS_SCHEMA = (
    "strengths map<string, double>, overall_rate double, suffixes array<string>"
)


def write_reputation(model: ReputationModel, folder: str) -> None:
    """Save a model to a folder that does not contain one. Priors are written last, so a partial write is unreadable."""
    for level in LEVELS:
        model.posteriors[level].write.parquet(f"{folder}/{level}")
    priors = {
        "strengths": model.strengths,
        "overall_rate": model.overall_rate,
        "suffixes": list(model.suffixes),
    }
    single_row_df = model.posteriors[LEVELS[0]].sparkSession.range(1, numPartitions=1)
    priors_struct = from_json(lit(json.dumps(priors)), _PRIORS_SCHEMA)
    single_row_df.select(inline(array(priors_struct))).write.parquet(f"{folder}/priors")


def read_reputation(spark: SparkSession, folder: str) -> ReputationModel:
    """Load a model from a folder. It scores both seen and unseen hosts exactly as the saved model did."""
    escaped_path = filesystem.escape_glob(folder)
    (priors,) = spark.read.parquet(f"{escaped_path}/priors").take(2)
    posteriors = {
        level: spark.read.parquet(f"{escaped_path}/{level}") for level in LEVELS
    }
    return ReputationModel(
        posteriors, priors.strengths, priors.overall_rate, tuple(priors.suffixes)
    )
