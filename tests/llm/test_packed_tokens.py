"""Packed ids against the tokenizer itself, read back from the files."""

import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.conftest import TOKENIZER
from vulnforge.llm.packed_tokens import END_ID, pack, token_digests, unpack
from vulnforge.llm.token_cache import TokenCache

TOKENS = Tokenizer.from_file(TOKENIZER)


@settings(deadline=None, max_examples=60)
@given(st.integers(1, 20), st.lists(st.integers(0, 2**20 - 1), min_size=1, max_size=50), st.data())
def test_any_slice_unpacks(width, ids, data):
    ids = np.array(ids, np.uint32) % (1 << width)
    first = data.draw(st.integers(0, len(ids) - 1))
    count = data.draw(st.integers(1, len(ids) - first))
    assert unpack(pack(ids, width), width, first, count).tolist() == ids[first:first + count].tolist()


def test_documents_come_back_in_order(documents):
    rows = [(9, "Some words, twice. Some words, twice."), (2, None), (5, ""), (7, "long " * 30_000), (5, "a  b\n\n c ")]
    got = [tuple(r) for r in token_digests(documents(rows), TOKENIZER).orderBy("start").collect()]
    want, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = TOKENS.encode(text or "", add_special_tokens=False).ids + [END_ID]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want
    assert token_digests(documents([]), TOKENIZER).count() == 0


def test_a_worker_keeps_few_parts():
    """Made-up words that never repeat; a worker lives on after the job, and so does what it keeps."""
    cache = TokenCache(lambda parts: [[1]] * len(parts))
    most = 0
    for k in range(0, 800_000, 20_000):
        cache.encode(pa.array([" ".join(f"word{n}" for n in range(k, k + 20_000))]))
        most = max(most, cache.held)
    assert most < 80 << 20
