"""Shared token ends, groups and link counts against a plain version that looks at one text at a time."""

import hashlib
import os
from collections import Counter
from itertools import accumulate, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.conftest import TOKENIZER
from vulnforge.llm.token_alignment import PIECE_FILE, align, alignment_scores, byte_level_vocabulary, piece_vocabulary, shared_ends
from vulnforge.llm.token_cache import TokenCache, byte_level_parts

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)
BYTES, MODEL = Tokenizer.from_file(TOKENIZER), SentencePieceProcessor(model_file=PIECES)
BYTES.encode_special_tokens = True
CHARACTERS = [*"ab,.' \n\té1\x1f\xa0#ł　", "▁", "<|endoftext|>", "<s>", "<0x0A>", "  ", " the", "ing", "tion"]
odd_texts = st.lists(st.sampled_from(CHARACTERS), max_size=14).map("".join)


def plain_groups(text):
    """Ids of both tokenizers group by group, or nothing where a tokenizer changes the text."""
    a, b = BYTES.encode(" " + text, add_special_tokens=False).ids, MODEL.encode(text)
    pieces_a = [byte_level_vocabulary(TOKENIZER).token_bytes[i].as_py() for i in a]
    pieces_b = [bytes([int(MODEL.id_to_piece(i)[3:5], 16)]) if MODEL.is_byte(i) else MODEL.id_to_piece(i).replace("▁", " ").encode()
                for i in b]
    if not text or {b"".join(pieces_a), b"".join(pieces_b)} != {(" " + text).encode()}:
        return []
    tokens_a = {end: k + 1 for k, end in enumerate(accumulate(map(len, pieces_a)))}
    tokens_b = {end: k + 1 for k, end in enumerate(accumulate(map(len, pieces_b)))}
    shared = sorted(tokens_a.keys() & tokens_b.keys())
    cuts = [(0, 0), *((tokens_a[end], tokens_b[end]) for end in shared)]
    return [(a[i:k], b[j:m]) for (i, j), (k, m) in pairwise(cuts)]


def digest(groups):
    text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
    return hashlib.sha256(text.encode()).hexdigest() if groups else ""


@settings(deadline=None, max_examples=200)
@given(st.sets(st.integers(0, 60)), st.sets(st.integers(0, 60)))
def test_shared_ends_are_the_common_elements(a, b):
    a, b = sorted(a | {61}), sorted(b | {61})
    i, j = shared_ends(a, b)
    assert [a[k] for k in i] == [b[k] for k in j] == sorted(set(a) & set(b))


@settings(deadline=None, max_examples=100)
@given(st.lists(odd_texts, min_size=1, max_size=8))
def test_groups_of_odd_texts(texts):
    (n_a, n_b, n_groups), hashes, _ = align(pa.array(texts), byte_level_vocabulary(TOKENIZER), piece_vocabulary(PIECES))
    for k, groups in enumerate(map(plain_groups, texts)):
        want = (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), digest(groups))
        assert (n_a[k], n_b[k], n_groups[k], hashes[k]) == want


@settings(deadline=None, max_examples=100)
@given(st.lists(odd_texts, min_size=1, max_size=8))
def test_cached_parts_equal_whole_texts(texts):
    ids, counts = TokenCache(byte_level_parts(BYTES), kept_bytes=500).encode(pa.array(texts))
    whole = [e.ids for e in BYTES.encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == list(map(len, whole)) and ids.tolist() == [i for x in whole for i in x]


def test_links_are_counted_over_all_documents(documents):
    rows = [(1, "the thing is the thing"), (2, "Nothing of the sort,\nthanks"), (3, None), (4, ""), (5, "▁ no space"),
            (1, "the thing is the thing"), (6, "word " * 40_000 + "end")]
    found = [plain_groups(text or "") for _, text in rows]
    links = Counter((a[-1], b[-1]) for groups in found for a, b in groups)
    best = {}
    for (_, b), n in links.items():
        best[b] = max(best.get(b, 0), n)
    want = []
    for (doc_id, _), groups in zip(rows, found, strict=True):
        counts = [(links[a[-1], b[-1]], best[b[-1]]) for a, b in groups]
        want.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups),
                     sum(n == most for n, most in counts), sum(n for n, _ in counts), digest(groups)))
    assert sorted(map(tuple, alignment_scores(documents(rows), TOKENIZER, PIECES).collect())) == sorted(want)
    assert alignment_scores(documents([]), TOKENIZER, PIECES).count() == 0
