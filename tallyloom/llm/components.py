"""Storing intermediate results and telling their rows apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.components import connected_components, stored

__all__ = ["connected_components", "numbered", "stored"]


def numbered(df: DataFrame, name: str = "row") -> DataFrame:
    """``df`` stored with a number for each row, which tells rows apart whose ids are NULL or repeat."""
    return stored(df.withColumn(name, F.monotonically_increasing_id()), "numbered")
