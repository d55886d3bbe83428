"""Personal data in text: patterns propose spans, checksums confirm them, nearby words move their score."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Kinds in the order used for spans that start together.
KINDS = ("email", "ip", "card", "phone", "iban")
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType()), T.StructField("score", T.DoubleType())]))
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())]))

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A number is only looked at from its first digit on, so a long row of digits is read once.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b")
_IBAN_LEAST = 15
_DIGIT = re.compile("[0-9]")

#: Whole words that make a kind likelier when they stand shortly before or after a span.
CONTEXT = {
    "email": ("mail", "email", "contact", "write"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "tel", "call", "mobile"),
    "iban": ("iban", "account", "bank"),
}
_CONTEXT = {kind: re.compile(rf"(?i)\b(?:{'|'.join(words)})\b") for kind, words in CONTEXT.items()}
#: Score of a confirmed span without such a word: kinds with a strong check start higher.
SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9}
_NEAR = 40


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international account number has the right check digits."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers may be followed by capitals or digits: the longest part that ends with a word and has the right check digits."""
    found = _IBAN.search(text)
    while found:
        start, stop = found.span()
        while stop > start and not mod97(text[start:stop].replace(" ", "")):
            stop = text.rfind(" ", start, stop)
            if len(text[start : max(start, stop)].replace(" ", "")) < _IBAN_LEAST:
                stop = start
        if stop > start:
            yield start, stop
        found = _IBAN.search(text, max(stop, start + 1))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each ``@``: the name runs back to the first character it can't hold, or to the address before."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points) of all confirmed spans, by start."""
    if not text:
        return []
    spans = [("email", a, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(part := g.lstrip("0")) <= 3 and int(part or 0) <= 255 for g in m.groups())]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
        spans += [("iban", *span) for span in _accounts(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _score(text: str, kind: str, start: int, stop: int) -> float:
    """The kind's own score, and a tenth more beside a word that names it."""
    before, after = max(0, start - _NEAR), min(len(text), stop + _NEAR)
    named = _CONTEXT[kind].search(text, before, start) or _CONTEXT[kind].search(text, stop, after)
    return round(SCORE[kind] + (0.1 if named else 0), 2)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with ``personal``: an array of ``kind, start, stop, score`` over the whole text.

    Positions count code points, the end is exclusive; spans of different kinds
    may overlap. A column named ``personal`` is replaced. NULL and empty texts
    have an empty array.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": k, "start": a, "stop": b, "score": _score(t, k, a, b)} for k, a, b in find_spans(t)] for t in (x.as_py() for x in batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, _SPANS_ARROW)], [*batch.schema.names, "personal"])

    kept = documents.drop("personal")
    return kept.mapInArrow(scan, T.StructType([*kept.schema.fields, T.StructField("personal", SPANS)]))


def redact(text: str | None, least: float = 0.0) -> str | None:
    """The text with each span that scores ``least`` or more replaced by its kind in brackets; overlapping spans are replaced as one."""
    out, free = [], 0
    for kind, start, stop in find_spans(text):
        if least and _score(text, kind, start, stop) < least:
            continue
        if start >= free:
            out += [text[free:start], f"[{kind}]"]
        free = max(free, stop)
    return "".join([*out, text[free:]]) if out else text


def redact_personal_data(documents: DataFrame, least: float = 0.0) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by its kind; rows, columns and all other text stay.

    With ``least``, spans that score lower stay too: 0.7 spares bare addresses
    and telephone numbers without a word nearby that names them.
    """

    def mask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([redact(t.as_py(), least) for t in batch.column("text")], pa.string())
            yield pa.RecordBatch.from_arrays([texts if n == "text" else c for n, c in zip(batch.schema.names, batch.columns, strict=True)], batch.schema.names)

    return documents.mapInArrow(mask, documents.schema)
