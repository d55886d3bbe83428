"""Column expressions shared by the marts; all are built-in Spark functions."""

from starmart.functions.codes import decode, MODE_LABELS, VISA_LABELS
from starmart.functions.text import (
    concat_skip_null,
    concat_strict,
    is_decimal_text,
    is_plain_int,
    is_signed_int,
    split_item,
)
from starmart.functions.time import (
    calendar_parts,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    sas_date,
    sas_date_or_null,
    weekday_number,
)
from starmart.functions.keys import hash_key, to_whole_decimal

__all__ = [
    "decode",
    "MODE_LABELS",
    "VISA_LABELS",
    "concat_skip_null",
    "concat_strict",
    "is_decimal_text",
    "is_plain_int",
    "is_signed_int",
    "split_item",
    "calendar_parts",
    "epoch_ms_to_second",
    "epoch_ms_to_timestamp",
    "sas_date",
    "sas_date_or_null",
    "weekday_number",
    "hash_key",
    "to_whole_decimal",
]
