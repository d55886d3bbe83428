"""Text helpers: splitting labels, joining names and validating numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits only: no sign, spaces or fraction.
PLAIN_INT = r"^[0-9]+\z"
# Optional minus, then digits only.
SIGNED_INT = r"^-?[0-9]+\z"
# Digits with an optional fraction and an optional exponent such as E+12.
DECIMAL_TEXT = r"^[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_item(c, sep: str, i: int) -> Column:
    """Zero-based item ``i`` of ``c`` split on the literal ``sep``, untrimmed; NULL if absent."""
    return F.get(F.split(_col(c), _literal_pattern(sep)), F.lit(i))


def _literal_pattern(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def concat_skip_null(*cols, sep: str = " ") -> Column:
    """Join with ``sep``; a NULL part counts as the empty string."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.coalesce(_col(c), F.lit("")))
    return F.concat(*parts)


def concat_strict(*cols, sep: str = " ") -> Column:
    """Join with ``sep``; any NULL part makes the result NULL."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c))
    return F.concat(*parts)


def is_plain_int(c) -> Column:
    """True when the text is digits only; NULL-safe (NULL gives false)."""
    return F.coalesce(_col(c).rlike(PLAIN_INT), F.lit(False))


def is_signed_int(c) -> Column:
    """True when the text is an optional minus and digits; NULL gives false."""
    return F.coalesce(_col(c).rlike(SIGNED_INT), F.lit(False))


def is_decimal_text(c) -> Column:
    """True when the text is a decimal number, optionally with an exponent (1.5E+12); NULL gives false."""
    return F.coalesce(_col(c).rlike(DECIMAL_TEXT), F.lit(False))
