"""Ranks, weights and scores against a plain version over Python lists."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from vulnforge.llm.importance_sampling import rank_documents

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_ranks(rows, target, least_words, percent):
    ours = Counter(b for _, text in rows for b in features(text)[1])
    theirs = Counter(b for text in target for b in features(text)[1])
    s_all, t_all = ours.total(), theirs.total()

    def gain(b):
        return math.floor(1000 * math.log((theirs[b] + 1) * (s_all + 10_000) / ((ours[b] + 1) * (t_all + 10_000))))

    out = []
    for doc_id, text in rows:
        words, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        share = (int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None, len(words)])
    able = sorted((r for r in out if r[5] >= least_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=str)


def test_ranks_equal_the_plain_version(documents):
    rows = [(k, " ".join(f"{w}{(k * w) % 7}" for w in range(k % 9))) for k in range(60)]
    rows += [(100, None), (101, ""), (102, "-- ?!"), (103, "İstanbul É日本 a_b\tA-B"), (104, "long word " * 30_000), (5, rows[5][1]), (5, rows[5][1])]
    target = ["00 13 26 long", None, "a b a b", "日本"]
    texts = documents([(0, t) for t in target])
    got = rank_documents(documents(rows), texts, least_words=3, percent=40).collect()
    assert sorted(map(tuple, got), key=str) == plain_ranks(rows, target, 3, 40)
    got = rank_documents(documents(rows), documents([]), least_words=3, percent=40).collect()
    assert sorted(map(tuple, got), key=str) == plain_ranks(rows, [], 3, 40)
    assert rank_documents(documents([]), texts).count() == 0
