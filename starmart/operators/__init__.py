"""Reusable DataFrame operators: picking rows per key, merges, ids, checks, ranking."""

from starmart.operators.dedup import first_per_key, last_per_key
from starmart.operators.merge import insert_ignore, upsert_columns, upsert_rows
from starmart.operators.ranking import top_k, top_k_per_group

__all__ = [
    "first_per_key",
    "last_per_key",
    "insert_ignore",
    "upsert_columns",
    "upsert_rows",
    "top_k",
    "top_k_per_group",
]
