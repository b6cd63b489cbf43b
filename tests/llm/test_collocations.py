"""Collocations against a brute-force count; all texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from airstream.llm import collocations as C

COLUMNS = "doc_id long, lang string, text string, key int, n string"


def expected(rows, min_count, top):
    found, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            found.update((lang, *words[i:i + k]) for i in range(len(words)) for k in range(1, 5) if i + k <= len(words))
    frequent = {k: a for k, a in found.items() if len(k) > 2 and a >= min_count}
    covered = set()
    for (lang, *words), a in frequent.items():
        inner = {(lang, *words[i:j]) for i in range(len(words)) for j in range(i + 2, len(words) + 1)} - {(lang, *words)}
        covered |= {p for p in inner if 100 * a >= 80 * found[p]}
    ranked = defaultdict(list)
    for (lang, *words), a in frequent.items():
        if (lang, *words) not in covered:
            score, k = min((2000000 * a // (found[(lang, *words[:k])] + found[(lang, *words[k:])]), k) for k in range(1, len(words)))
            ranked[lang].append((-score, -a, " ".join(words).encode(), found[(lang, *words[:k])], found[(lang, *words[k:])]))
    return sorted((lang, i, phrase.decode(), -a, l, r, total[lang], -score) for lang, all_of in ranked.items()
                  for i, (score, a, phrase, l, r) in enumerate(sorted(all_of)[:top], 1))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["a", "b", "c", "Dé", "e\x01", "e", "ß x", "İ", "-"]
    texts = [(rng.choice(["en", "de", None, "x y", ""]), "".join(rng.choices(words, [9, 5, 3, 2, 2, 2, 1, 1, 1])[0]
              + rng.choice([" ", " ", " ", "\t ", ". ", "\n"]) for _ in range(rng.choice([0, 1, 5, 400])))) for _ in range(150)]
    # One phrase that makes up a third of everything, an empty, a null and a very long text.
    return texts + [("en", "a b c " * 4000), ("en", ""), (None, None), ("de", " \t"), ("fr", "only " * 9)]


@pytest.mark.parametrize("block", [200, 2 ** 20])
def test_collocations_equal_a_plain_count(spark, rows, monkeypatch, block):
    cuts = C.range_cuts
    # Many cuts, so that common phrases are counted in several partitions.
    monkeypatch.setattr(C, "range_cuts", lambda documents, partitions: cuts(documents, 40))
    monkeypatch.setattr(C, "BLOCK_WORDS", block)
    table = spark.createDataFrame([(i, *r, 1, "x") for i, r in enumerate(rows)], COLUMNS).repartition(5)
    got = sorted(tuple(r) for r in C.collocations(table, 5, 40).collect())
    assert got == expected(rows, 5, 40)


def test_no_documents_have_no_collocations(spark):
    assert C.collocations(spark.createDataFrame([], COLUMNS)).collect() == []
    assert C.collocations(spark.createDataFrame([(1, None, None, 1, "x")], COLUMNS)).collect() == []
