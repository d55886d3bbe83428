"""Secrets in text, found through an inverted index of the trigrams that each rule needs.

A regular expression with fixed parts can only match where their trigrams
occur. The index holds the documents of each such trigram; a rule's documents
are the intersections and unions of these postings, and only they are searched
with the expression itself. A rule without fixed parts searches every text.
Everything runs as Spark expressions.
"""

from __future__ import annotations

import re._constants as op
import re._parser
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import row_key


@dataclass(frozen=True)
class Rule:
    """A kind of secret: an expression, and the least length of what ``group`` matches (0: all of it)."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("key_block", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36}"),
)
_MOST_STRINGS = 32
#: Trigrams in one 64-bit number, and matches added up at a time.
_BITS = 63
_RUN = 128


def _strings(node: tuple) -> set[str] | None:
    """All strings that a part of an expression matches, or None if they are many."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value)}
    if kind is op.IN and len(value) <= 8 and all(k is op.LITERAL for k, _ in value):
        return {chr(c) for _, c in value}
    if kind is op.SUBPATTERN:
        return _joined(value[-1])
    if kind is op.BRANCH:
        options = [_joined(x) for x in value[1]]
        return None if None in options else set().union(*options)
    if kind is op.MAX_REPEAT and value[1] == 1:
        inner = _joined(value[2])
        return None if inner is None else inner | {""} if value[0] == 0 else inner
    return None


def _joined(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        more = _strings(node)
        if more is None or len(found) * len(more) > _MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Lower-case trigrams that any match has: all of one set at least, from each list.

    An empty result means that the expression fixes no three characters in a row.
    """
    query, run = [], {""}
    for node in [*re._parser.parse(pattern), (None, None)]:
        more = _strings(node)
        if more is not None and len(run) * len(more) <= _MOST_STRINGS:
            run = {a + b for a, b in product(run, more)}
            continue
        if min(map(len, run)) >= 3:
            query.append([frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in sorted(run)])
        run = more if more is not None else {""}
    return query


def trigram_postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: one row ``gram, k1, k2`` for each text and each of ``trigrams`` (by number) in it."""
    low = F.lower("text")
    blocks = [trigrams[i : i + _BITS] for i in range(0, len(trigrams), _BITS)]
    bits = [reduce(Column.bitwiseOR, [F.shiftleft(F.contains(low, F.lit(t)).cast("long"), i) for i, t in enumerate(block)]).alias(f"b{n}") for n, block in enumerate(blocks)]
    marked = documents.select("k1", "k2", *bits).where(" or ".join(f"b{n} != 0" for n in range(len(blocks))))
    grams = [F.expr(f"transform(filter(sequence(0, {len(block) - 1}), i -> getbit(b{n}, i) = 1), i -> i + {n * _BITS})") for n, block in enumerate(blocks)]
    return marked.select(F.explode(F.concat(*grams)).alias("gram"), "k1", "k2")


_SPAN = "struct<start:int,rank:int,kind:string,stop:int,value:int>"


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's matches as an array of ``start, rank, kind, stop``; positions add up what lies between matches.

    Matches are added up in runs of ``_RUN``, then the runs: an array that grows
    match by match would be copied each time.
    """
    pattern = F.lit(rule.pattern)
    parts = F.filter(
        F.arrays_zip(
            F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
            F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"),
            F.transform(F.split(text, rule.pattern, -1), F.length).alias("before"),
        ),
        lambda p: p["size"].isNotNull(),
    )

    def span(at: Column, p: Column) -> Column:
        start = at + p["before"]
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), (start + p["size"]).alias("stop"), p["value"].alias("value"))

    def add(a: Column, p: Column) -> Column:
        return F.struct((a["at"] + p["before"] + p["size"]).alias("at"), F.concat(a["found"], F.array(span(a["at"], p))).alias("found"))

    def moved(by: Column, s: Column) -> Column:
        return F.struct((s["start"] + by).alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), (s["stop"] + by).alias("stop"), s["value"].alias("value"))

    def join(a: Column, run: Column) -> Column:
        return F.struct((a["at"] + run["at"]).alias("at"), F.concat(a["found"], F.array(F.transform(run["found"], lambda s: moved(a["at"], s)))).alias("found"))

    none = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<{_SPAN}>)").alias("found"))
    # an array of one binds the matches to a name, so they are looked for once
    runs = F.transform(F.array(parts), lambda p: F.transform(F.sequence(F.lit(0), F.floor((F.size(p) - 1) / _RUN).cast("int")), lambda i: F.aggregate(F.slice(p, i * _RUN + 1, _RUN), none, add)))[0]
    found = F.flatten(F.aggregate(runs, F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<array<{_SPAN}>>)").alias("found")), join)["found"])
    return F.when(F.regexp_like(text, pattern), F.filter(found, lambda s: s["value"] >= rule.least)).otherwise(F.expr(f"cast(array() as array<{_SPAN}>)"))


def _all_met(grams: set[int]) -> Column:
    """Whether a text has all of these trigrams."""
    masks = {n: sum(1 << g % _BITS for g in grams if g // _BITS == n) for n in {g // _BITS for g in grams}}
    return reduce(Column.__and__, [F.col(f"grams{n}").bitwiseAND(F.lit(m)) == F.lit(m) for n, m in sorted(masks.items())])


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with ``secrets``: an array of ``kind, start, stop`` over the whole text.

    Matches of one rule never overlap, those of different rules may. Spans are
    ordered by start, then by the rules' order; positions count code points,
    the end is exclusive. A column named ``secrets`` is replaced. NULL and
    empty texts have an empty array.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    trigrams = sorted({t for q in queries.values() for options in q for s in options for t in s})
    number = {t: i for i, t in enumerate(trigrams)}
    keep = [c for c in documents.columns if c != "secrets"]
    keyed = documents.select(*row_key(*[c for c in ("doc_id", "text") if c in keep]), F.struct(*keep).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    out = keyed
    if trigrams:
        postings = trigram_postings(keyed, trigrams)
        words = range(-(-len(trigrams) // _BITS))
        met = postings.groupBy("k1", "k2").agg(*[F.bit_or(F.expr(f"if(gram div {_BITS} = {n}, shiftleft(1L, gram % {_BITS}), 0L)")).alias(f"grams{n}") for n in words])
        out = keyed.join(met, ["k1", "k2"], "left")
    text, found = F.col("text"), []
    for rank, rule in enumerate(rules):
        spans = _spans(text, rule, rank)
        for options in queries[rule.kind]:
            possible = reduce(Column.__or__, [_all_met({number[t] for t in s}) for s in options])
            spans = F.when(possible, spans).otherwise(F.expr(f"cast(array() as array<{_SPAN}>)"))
        found.append(spans)
    spans = F.transform(F.array_sort(F.concat(*found)), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))
    return out.select(*[F.col("row")[c].alias(c) for c in keep], spans.alias("secrets"))
