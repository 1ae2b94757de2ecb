"""Groups of near copies by signatures, against a comparison of all pairs of sets. Texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from depthwise.llm import signatures
from depthwise.llm.signatures import group_near_copies

SCHEMA = "doc_id long, text string, set_id string, n int"


def groups(docs: list[tuple]) -> dict[int, tuple]:
    sets = {}
    for i, text in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    least = {i: i for i in sets}
    ids = sorted(i for i in sets if sets[i])
    for a in ids:
        for b in ids:
            if a < b and least[a] != least[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((least[a], least[b]))
                least = {i: low if own == high else own for i, own in least.items()}
    return {i: (len(sets[i]), least[i], least[i] == i) for i in sets}


def some_docs(rng: random.Random) -> list[tuple]:
    words = [f"w{k}" for k in range(3000)]
    texts = ["", None, " \t\n", "one two", "One  two", "one two three four five", "é É"]
    for _ in range(12):
        base = rng.choices(words, k=rng.randrange(20, 400))
        for _ in range(rng.randrange(2, 25)):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [" ".join(rng.choices(words, k=60)) for _ in range(50)]
    rng.shuffle(texts)
    return list(enumerate(texts + texts[:5]))


@pytest.mark.parametrize("part", [signatures.PART_SHINGLES, 1500])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, part):
    """With parts of 1500 shingles, most clusters are divided."""
    monkeypatch.setattr(signatures, "PART_SHINGLES", part)
    docs = some_docs(random.Random(part))
    rows = spark.createDataFrame([(i, t, "s", 1) for i, t in docs], SCHEMA).repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in group_near_copies(spark, rows).collect()}
    assert found == groups(docs)


def test_no_documents(spark):
    assert group_near_copies(spark, spark.createDataFrame([], SCHEMA)).count() == 0
