"""Token ids of whole batches of texts, word by word.

A text is cut before every single space that stands between two characters
which are not white space.  Tokenizers that never join characters across
such a place give the same ids for the parts as for the whole text, so every
distinct part is encoded once and its ids are copied to all its places with
array operations.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Unicode white space.
_SPACE = "\t-\r\x1c-\x1f \x85\xa0  -     　"
_ODD_SPACING = f"^[{_SPACE}]|[{_SPACE}] | [{_SPACE}]| $"
_CUT = re.compile(f"(?<=[^{_SPACE}]) (?=[^{_SPACE}])")
# Letters whose bytes the vocabulary spells with one or two characters: Latin, with and without accents.
_LETTERS = [chr(c) for c in range(0x250) if chr(c).isalpha()]
# Python's size of a dictionary entry with its two objects, besides their contents.
_ENTRY_BYTES = 200
KEPT_BYTES = 64 << 20
TEXTS_TOGETHER, BYTES_TOGETHER = 1000, 4 << 20


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions starts[k], starts[k] + 1, ... of every piece k, one piece after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())


def slices(batch: pa.RecordBatch, column: int, most_bytes: int = BYTES_TOGETHER) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with a limited number of texts and, but for single long texts, of bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    first, held = 0, 0
    for k, size in enumerate(sizes.tolist()):
        if k > first and (k - first == TEXTS_TOGETHER or held + size > most_bytes):
            yield batch.slice(first, k - first)
            first, held = k, 0
        held += size
    if first < len(batch):
        yield batch.slice(first)


def _parts(texts: pa.Array) -> pa.Array:
    """The parts of every text, without the spaces that they were cut at."""
    lists = pc.split_pattern(texts, " ")
    odd = np.flatnonzero(pc.match_substring_regex(texts, _ODD_SPACING).to_numpy(zero_copy_only=False))
    if not len(odd):
        return lists
    # Splitting at every space is wrong for these texts, so each is split by itself.
    cut = pa.array([_CUT.split(t) for t in texts.take(pa.array(odd)).to_pylist()], lists.type)
    order = np.arange(len(texts))
    order[odd] = len(texts) + np.arange(len(odd))
    return pa.concat_arrays([lists, cut]).take(pa.array(order))


class TokenCache:
    """Ids of the parts met so far, as bytes; it starts over once they take more than ``kept_bytes``."""

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]], kept_bytes: int = KEPT_BYTES) -> None:
        self.encode_parts, self.kept_bytes = encode, kept_bytes
        self.known: dict[str, bytes] = {}
        self.held = 0

    def ids_of(self, parts: list[str]) -> list[bytes]:
        if self.held > self.kept_bytes:
            self.known, self.held = {}, 0
        found = list(map(self.known.get, parts))
        missing = [k for k, ids in enumerate(found) if ids is None]
        new = [parts[k] for k in missing]
        made = [array("I", ids).tobytes() for ids in self.encode_parts(new)]
        self.known.update(zip(new, made, strict=True))
        self.held += sum(map(len, new)) + sum(map(len, made)) + _ENTRY_BYTES * len(new)
        for k, ids in zip(missing, made, strict=True):
            found[k] = ids
        return found

    def encode(self, texts: pa.Array, spaced: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has.

        With ``spaced`` every text is read as if a space stood before it.
        """
        if not len(texts):
            return np.empty(0, "<u4"), np.empty(0, np.int64)
        lists = _parts(texts)
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        firsts = np.cumsum(sizes) - sizes
        coded = lists.flatten().dictionary_encode()
        at = coded.indices.to_numpy().astype(np.int64)
        parts = [" " + p for p in coded.dictionary.to_numpy(zero_copy_only=False).tolist()]
        if not spaced:
            at[firsts] = len(parts) + np.arange(len(texts))
            parts += lists.flatten().take(pa.array(firsts)).to_pylist()
        found = self.ids_of(parts)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids = np.frombuffer(b"".join(found), "<u4")
        per_part = lengths[at]
        return ids[gather((np.cumsum(lengths) - lengths)[at], per_part)], np.add.reduceat(per_part, firsts)


def byte_level_parts(tokenizer) -> Callable[[list[str]], Iterable[list[int]]]:
    """Encode parts with a byte-level BPE tokenizer of the tokenizers library.

    Its splitting pattern sets words of letters, commas, full stops and line
    ends apart, so parts made of nothing else are looked up mark by mark and
    their words go straight to the tokenizer's merges.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    merge, whole = tokenizer.model.tokenize, tokenizer.encode_batch_fast
    letters = "".join(_LETTERS)
    spelled = str.maketrans({c: tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in " " + letters})
    word, simple = re.compile(f" ?[{letters}]+"), re.compile(f" ?[{letters}]+[,.]?(?:\n[{letters}]+[,.]?)*")
    marks = {mark: whole([mark], add_special_tokens=False)[0].ids for mark in ",.\n"}

    def merged(text: str) -> list[int]:
        if text[1:].isalpha():
            return [t.id for t in merge(text.translate(spelled))]
        ids, at = [], 0
        for w in word.finditer(text):
            ids += [i for mark in text[at : w.start()] for i in marks[mark]]
            ids += [t.id for t in merge(w[0].translate(spelled))]
            at = w.end()
        return ids + [i for mark in text[at:] for i in marks[mark]]

    def encode(parts: list[str]) -> Iterator[list[int]]:
        others = iter(whole([p for p in parts if not simple.fullmatch(p)], add_special_tokens=False))
        return (merged(p) if simple.fullmatch(p) else next(others).ids for p in parts)

    return encode


def piece_parts(processor) -> Callable[[list[str]], list[list[int]]]:
    """Encode parts that start with a space with a sentencepiece model, which adds that space itself."""
    return lambda parts: processor.encode([p[1:] for p in parts], num_threads=1)
