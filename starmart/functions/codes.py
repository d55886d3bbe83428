"""Decoding of numeric codes in the arrival records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Travel mode codes of the arrival records.
MODE_LABELS = {1: "Air", 2: "Sea", 3: "Land", 9: "Notreported"}
# Visa purpose codes of the arrival records.
VISA_LABELS = {1: "Business", 2: "Pleasure", 3: "Student"}


def decode(c, mapping: dict) -> Column:
    """A ``when`` chain mapping codes to labels; any other code gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == F.lit(code), F.lit(label)) if expr is None else expr.when(c == F.lit(code), F.lit(label))
    return expr
