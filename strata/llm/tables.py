"""Tables that an operator keeps between two of its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.session import run_folder


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once to shared storage, so that later steps all read the same and lost executors cost nothing."""
    folder = f"{run_folder(rows.sparkSession, 'llm')}/{name}"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
