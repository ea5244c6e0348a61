"""Builders for small test inputs. All test records are synthetic."""

from __future__ import annotations

import gzip
import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from scholarflow.entities import Entity
from scholarflow.operators.conform import apply_types


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Build a DataFrame in the JVM from tuples or dicts, preserving the order of map entries."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps(row_dicts)), ArrayType(schema)))
    )


def records(spark: SparkSession, entity: Entity, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of raw records, cast to the entity's declared types."""
    return apply_types(create_df(spark, entity.schema, rows), entity.types)


def create_lines_df(
    spark: SparkSession, lines: Iterable[str], entity: str = "works"
) -> DataFrame:
    rows = [(entity, line_no, line) for line_no, line in enumerate(lines, start=1)]
    return create_df(spark, "entity string, line_no int, line string", rows)


def evaluate_expression(
    spark: SparkSession, expression: Column, input_type: str, inputs: Iterable
) -> list:
    """Evaluate an expression over column ``x`` for each input value."""
    input_df = create_df(spark, f"x {input_type}", [(value,) for value in inputs])
    return [row[0] for row in input_df.select(expression).collect()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)


def make_work(
    work_id: str,
    authors: Iterable = (),
    cites: Iterable = (),
    tags: Iterable = (),
    **overrides,
) -> dict:
    return {
        "id": work_id,
        "authorships": [{"author": {"id": author}} for author in authors],
        "referenced_works": list(cites),
        "concepts": [{"id": tag, "score": 0.5} for tag in tags],
        **overrides,
    }


def write_files(root: Path, files: Mapping[str, Iterable[str | dict]]) -> str:
    """Write gzip files under ``root``, serialising dicts as JSON lines. Return the root as a string."""
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        with gzip.open(root / path, "wt", encoding="utf-8") as out:
            out.writelines(
                f"{json.dumps(line) if isinstance(line, dict) else line}\n"
                for line in content
            )
    return str(root)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows read by all file scans of an action, after row group and page skipping."""
    return sum(stage.inputRecords() for stage in get_stage_metrics(spark, action))


def get_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run an action and return Spark's metrics for each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return [status_store.lastStageAttempt(stage) for stage in stage_ids]
