"""Predefined jobs that run on a directory of raw Parquet tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; all other arguments are optional. Jobs that write
data accept an ``out`` directory, which defaults to a new path under the shared scratch directory.

Jobs that can be expressed in SQL have a matching ``*_SQL`` constant: a DuckDB reference query over views
named after the tables. The tests compare each job's output with that of its reference query.
"""

# DOI resolver prefix of the sample catalogue, which the other job defaults also target. The CLI and all
# code outside this package default to the public resolver instead.
SAMPLE_DOI_RESOLVER = "https://doi.example/"
