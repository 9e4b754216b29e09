"""Benchmark leaks, toxicity and mixing on made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from vulnforge.llm import decontamination, mixing, toxicity

WORDS = [f"{a}{b}{c}" for a in "bdfg" for b in "aeiou" for c in ("lam", "nor", "tis", "vek", "rop")]


def test_leaks_with_edits(spark, documents):
    rng = random.Random(3)
    items = [(k, " ".join(rng.choices(WORDS, k=30))) for k in range(20)] + [(99, None), (100, "too short")]
    rows, want = [], set()
    for k in range(60):
        words = items[k % 20][1].split()
        for _ in range(k % 5):
            words[rng.randrange(len(words))] = rng.choice(["changed", "", "two words"])
        text = rng.choices(WORDS, k=40) + words + rng.choices(WORDS, k=40)
        rows.append((k, " ".join(text)))
        want.add((k, k % 20))
    rows += [(200 + k, " ".join(rng.choices(WORDS, k=300))) for k in range(20)] + [(300, None), (301, "")]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(documents(rows), table).collect()}
    assert found <= want and len(found) >= 0.95 * len(want)
    assert {r.doc_id for r in decontamination.without_leaks(documents(rows), table).select("doc_id").collect()} >= {*range(200, 220), 300, 301}


def test_leaks_of_long_and_short_items():
    rng = random.Random(6)
    words = [a + b for a in WORDS for b in WORDS[:20]]
    items = [(k, " ".join(rng.choices(words, k=200))) for k in range(12)] + [(50, "seven words that stand here for word"), (51, "one")]
    index = decontamination.ItemIndex(items)
    for k in range(12):
        text = items[k][1].split()
        for place in rng.sample(range(200), 50):
            text[place] = rng.choice(["changed", "", text[place] + " more"])
        found = index.leaks(" ".join(rng.choices(words, k=40) + text + rng.choices(words, k=40)))
        assert [item for item, *_ in found] == [k]
    assert index.leaks("See: Seven words that stand here for word one") == [(50, 1, 8, 0), (51, 8, 9, 0)]
    assert index.leaks("seven words that stand here for words") == []


def test_toxic_documents_held_out(spark, documents):
    rng = random.Random(4)
    rows = [(k, " ".join(rng.choices(WORDS, k=60) + rng.choices(["wrolish", "grimble"], k=3) * (k % 4 == 0))) for k in range(600)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(600)], "doc_id bigint, toxic int")
    docs = documents([*rows, (900, None)])
    scored = toxicity.toxic_passages(docs, toxicity.fit(docs, labels)).filter(toxicity.held_out()).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored if r.doc_id < 600)
    assert {r.score for r in toxicity.toxic_passages(docs, toxicity.fit(docs, labels.limit(0))).collect()} == {0.0}


def test_scores_do_not_depend_on_the_sample(spark, documents, monkeypatch):
    rng = random.Random(5)
    # One in nine is toxic; some toxic texts lack the made-up words and some clean ones have them.
    rows = [(k, " ".join(rng.choices(WORDS, k=60) + rng.choices(["wrolish", "grimble"], k=rng.choice([0, 1, 2, 3] if k % 9 == 0 else [0] * 9 + [1, 2]))))
            for k in range(4500)]
    docs, labels = documents(rows), spark.createDataFrame([(k, int(k % 9 == 0)) for k in range(4500)], "doc_id bigint, toxic int")
    for most in (10_000, 300):
        monkeypatch.setattr(toxicity, "MOST_LABELLED", most)
        mean = toxicity.toxic_passages(docs, toxicity.fit(docs, labels)).agg(F.avg("score")).first()[0]
        assert mean == pytest.approx(1 / 9, abs=0.03), most


def test_targets_follow_repeated_sharing(spark):
    sizes = {"a": 100, "b": 5000, "c": 40, "d": 900, None: 700}
    totals = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r.source: r.target for r in mixing.source_targets(totals).collect()}
    weight = dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1], strict=True))
    want, left = {}, 1.5 * sum(sizes.values())
    while True:
        open_ = [s for s in sizes if s not in want]
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = [s for s in open_ if share[s] > 2 * sizes[s]]
        if not full:
            want |= share
            break
        want |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
    assert got == pytest.approx(want)


def test_mixed_rows_match_the_plan(documents):
    docs = documents([(k, "w " * (k % 7), "x" if k % 3 else None) for k in range(300)] + [(999, None, "y")])
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    first = sorted(map(tuple, mixed.groupBy("doc_id").count().collect()))
    assert first == sorted(map(tuple, mixing.mix(docs.repartition(5)).groupBy("doc_id").count().collect()))
    assert max(n for _, n in first) <= 2
    total = docs.agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == pytest.approx(1.5 * total, rel=0.05)
