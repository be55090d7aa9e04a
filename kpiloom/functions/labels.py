"""Display labels of organisation units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kpiloom.functions.text import strip_spaces


def unit_label(name: Column, suffix: str) -> Column:
    """Trimmed leader name plus a unit suffix; NULL stays NULL (``concat`` propagates it)."""
    return F.concat(strip_spaces(name), F.lit(suffix))
