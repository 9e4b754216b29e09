"""Fingerprints, edited texts and likeness against a plain version, and sums over inserted and deleted paragraphs."""

import hashlib
import math
import re

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vulnforge.llm.fingerprints import as_text, combine, edited_likeness, fingerprint_texts


def plain_lanes(text):
    features = []
    for paragraph in filter(re.compile(r"[^ \t-\r]").search, text.split("\n")):
        words = re.findall(r"[^ \t-\r]+", paragraph)
        features += [paragraph + "\n", *(" ".join(words[k : k + 3]) for k in range(len(words) - 2))]
    hashes = [[xxh64_intdigest(seed.to_bytes(4, "little"), xxh64_intdigest(f.encode(), 42)) for f in features] for seed in range(2)]
    bits = [*((seed, k) for seed in range(2) for k in range(32)), *((seed, k + 32) for seed in range(2) for k in range(32))]
    return [sum(1 if h >> k & 1 else -1 for h in hashes[seed]) for seed, k in bits]


def hexadecimal(lanes):
    return "".join(f"{v % 2**20:05X}" for v in lanes)


def cosine(a, b):
    if a == b:
        return 1.0
    lengths = math.sqrt(sum(x * x for x in a) * sum(x * x for x in b))
    return max(0.0, min(1.0, sum(x * y for x, y in zip(a, b)) / lengths)) if lengths else 0.0


def check(documents, rows):
    ordered = sorted(((k, t or "") for k, t in rows), key=lambda r: (-r[0], r[1]))
    want = []
    for (doc_id, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        lanes, edited_lanes = plain_lanes(text), plain_lanes(edited)
        want.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), hexadecimal(lanes), hexadecimal(edited_lanes),
                     round(cosine(lanes, edited_lanes), 9), round(cosine(lanes, plain_lanes(after)), 9)))
    got = [(*r[:5], round(r[5], 9), round(r[6], 9)) for r in edited_likeness(documents(rows)).collect()]
    assert sorted(got) == sorted(want)


def test_fingerprints_of_odd_documents(documents):
    check(documents, [(3, None), (9, ""), (4, "one two three four\n\n \tfive"), (4, "one two three four\n\n \tfive"), (4, "another"), (17, "é𝄞日本 a\r\nb c d e"),
                      (11, "\n\n"), (12, "lo ng " * 30_000), (1, "one  two three four"), (70, "one two three four five six seven")])
    check(documents, [(5, "alone with itself for once")])
    assert edited_likeness(documents([])).count() == 0


def test_next_document_across_many_stretches(documents):
    check(documents, [(k * k, f"text {k} of some words\nand {k % 7} more of them") for k in range(300)])


def test_paragraphs_are_added_and_deleted_in_any_order(documents):
    rows = [(1, "first line here\nsecond line there"), (2, "a third one of five words"), (3, "a third one of five words\nsecond line there\nfirst line here"),
            (4, "second line there")]
    lanes = fingerprint_texts(documents(rows).select("doc_id", "text"), "text")
    row = lanes.groupBy().pivot("doc_id", [1, 2, 3, 4]).agg(F.first("lanes"))
    a, b, both, part = (F.col(str(k)) for k in (1, 2, 3, 4))
    rest = combine(combine(both, part, -1), b, -1)
    assert row.select(combine(a, b) == both, as_text(rest)).first() == (True, hexadecimal(plain_lanes("first line here")))
