"""Helpers for column expressions of any type."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time for each row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
