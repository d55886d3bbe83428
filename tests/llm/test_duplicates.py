"""Repeated passages and near copies against plain comparisons of all texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from starmart.llm import ngram_join
from starmart.llm.graph import components
from starmart.llm.ngram_join import bands_for, drop_near_duplicates, near_duplicates
from starmart.llm.substring_dedup import remove_repeated_spans
from tests.llm.made import documents, odd_texts, prose


def kept_by_hand(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    for (doc, _), w in zip(texts, words, strict=True):
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        yield doc, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()


@pytest.mark.parametrize("window, ngram", [(35, 10), (12, 4)])
def test_repeated_spans(spark, window, ngram):
    texts = odd_texts()
    got = remove_repeated_spans(documents(spark, texts), window, ngram).drop("kept").collect()
    assert Counter(map(tuple, got)) == Counter(kept_by_hand(texts, window))


def test_repeated_spans_of_few_words(spark):
    chance = random.Random(4)
    texts = [(i, " ".join(chance.choice("ab") for _ in range(chance.randint(0, 40)))) for i in range(60)]
    got = remove_repeated_spans(documents(spark, texts), 8, 3).drop("kept").collect()
    assert Counter(map(tuple, got)) == Counter(kept_by_hand(texts, 8))


def classes_by_hand(texts, threshold):
    def grams(text):
        w = (text or "").split()
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())

    sets, links, group = [grams(t) for _, t in texts], Counter(), list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= threshold * len(a | b):
                links[i] += 1
                links[j] += 1
                group = [group[j] if g == group[i] else g for g in group]
    for i, (doc, _) in enumerate(texts):
        ids = [d for (d, _), g in zip(texts, group, strict=True) if g == group[i] and d is not None]
        yield doc, min(ids, default=None), links[i]


def test_near_duplicates(spark):
    texts = odd_texts()
    found = near_duplicates(documents(spark, texts))
    assert Counter((r.doc_id, r.class_id, r.n_links) for r in found.collect()) == Counter(classes_by_hand(texts, 0.8))


def test_texts_that_repeat_themselves_in_a_family_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", 500)
    texts = [(10 * i + j, " ".join([prose(120, i)] * times)) for i in range(4) for j, times in enumerate((1, 2, 50))]
    found = near_duplicates(documents(spark, texts))
    assert Counter((r.doc_id, r.class_id, r.n_links) for r in found.collect()) == Counter(classes_by_hand(texts, 0.8))


def test_one_of_each_class_stays(spark):
    kept = drop_near_duplicates(documents(spark, odd_texts()))
    assert kept.columns == documents(spark, odd_texts()).columns
    texts = [r.text for r in kept.collect()]
    assert sum((t or "").startswith(odd_texts()[0][1][:50]) for t in texts) == 1
    assert texts.count("one") == 1 and texts.count("") == 1


def test_empty_tables(spark):
    none = documents(spark, [])
    assert remove_repeated_spans(none).count() == near_duplicates(none).count() == drop_near_duplicates(none).count() == 0


def test_bands_reach_the_recall():
    bands, rows = bands_for(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (-5, 200)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), -5: -5, 200: -5}
