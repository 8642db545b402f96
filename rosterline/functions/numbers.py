"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp(value: Column, min_value: float, max_value: float) -> Column:
    """Clamp a value to the inclusive range, preserving nulls."""
    return (
        F.when(value < min_value, min_value)
        .when(value > max_value, max_value)
        .otherwise(value)
    )
