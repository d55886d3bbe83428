"""Readers for the raw inputs of both marts."""

from starmart.sources.tables import read_raw
from starmart.sources.extracts import read_extracts

__all__ = [
    "read_raw",
    "read_extracts",
]
