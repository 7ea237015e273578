"""Intermediate results kept in the shared folder, so that a lost executor
costs no recomputation and every later step reads the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattspark.session import run_folder


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once to a fresh folder of the shared folder and read it back."""
    spark = frame.sparkSession
    folder = run_folder(spark, name)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
