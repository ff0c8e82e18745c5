"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from frictionlens.session import checkpoint_root


def written(frame: DataFrame, name: str) -> DataFrame:
    """The frame's rows as a table in the shared checkpoint folder, so that no later step computes them again."""
    path = f"{checkpoint_root(frame.sparkSession)}/{name}-{uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
