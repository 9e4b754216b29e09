"""Groups of near copies against a comparison of all pairs."""

import random
import re

from vulnforge.llm.near_duplicates import near_duplicate_groups


def brute_force(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * shared >= 75 * (len(sets[i]) + len(sets[j]) - shared):
                group[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[root(i)]) for i, (doc_id, _) in enumerate(rows))


def test_groups_match_all_pairs(documents):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    passage = rng.choices(words, k=40)
    rows = []
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([6, 30, 80, 150]))
        for _ in range(rng.choice([1, 4, 25])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            if rng.random() < 0.3:
                copy += passage
            rows.append(" ".join(copy))
    rows += ["Same words HERE", "same  words\nhere", "same words", "", None, "one", "One", rows[0], rows[0]]
    rng.shuffle(rows)
    rows = [(7 * k % 1009, text) for k, text in enumerate(rows)]
    got = sorted(tuple(r) for r in near_duplicate_groups(documents(rows)).collect())
    assert got == brute_force(rows)


def test_empty_table(documents):
    assert near_duplicate_groups(documents([])).count() == 0
