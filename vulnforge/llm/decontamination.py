"""Find passages of benchmark items in documents, also with words changed, added or left out.

Distances are edits of words.  A random walk over a passage (advance or stay,
by a random bit of the current word) turns few edits into few differing
places, so samples of places are often equal for similar passages.  Few walks
suffice for short passages only, so an item is looked up by pieces of at most
``PIECE_WORDS`` words: at least one piece has no larger share of edits than the
whole.  Every piece-sized window near a shared word triple is walked and looked
up by its samples, and where one matches, the whole item is verified by its
exact edit distance.  ``WALKS`` walks with ``TABLES`` samples each find a
passage at the edit limit with a probability above 0.99 and an unchanged one
always.  Items of exactly 8 words are found with 0.97, as two changed words can
leave them without a triple.

An item may differ from the text in up to ``MOST_EDITS`` of its words.  Items
under ``LEAST_WORDS`` words match only word for word.  A missing text has no
passages; repeated rows give repeated results; other columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnforge.llm.shingles import mix, word_hashes
from vulnforge.llm.texts import map_texts, read_table, text_udf

MOST_EDITS = 0.25
LEAST_WORDS = 8
WALKS = 6
TABLES = 12
SAMPLED = 3
# Items compared in one pass over the documents.
BLOCK_ITEMS = 20_000
# Longer items are looked up by pieces of at most so many words.
PIECE_WORDS = 30
LEAKS = "array<struct<item_id: bigint, start: int, end: int, edits: int>>"
_FILTER_BITS = 22


def triples(words: np.ndarray) -> np.ndarray:
    """A hash of every three words in a row."""
    if len(words) < 3:
        return np.empty(0, np.uint64)
    return mix(words[:-2] + words[1:-1] * np.uint64(0x9E3779B97F4A7C15) + words[2:] * np.uint64(0xC2B2AE3D27D4EB4F))


def walk_samples(windows: np.ndarray) -> np.ndarray:
    """Hashes of the sampled places of every walk, for windows of one length: one row per window."""
    count, n = windows.shape
    random = np.random.default_rng(n)
    padded = np.hstack([windows, np.zeros((count, 1), np.uint64)])
    rows, keys = np.arange(count), []
    for _ in range(WALKS):
        coins = random.integers(0, 2**63, 2 * n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        at, seen = np.zeros(count, np.int64), np.empty((count, 2 * n), np.uint64)
        for step, coin in enumerate(coins):
            word = seen[:, step] = padded[rows, at]
            at = np.minimum(at + ((word * coin) >> np.uint64(63)).astype(np.int64), n)
        places = random.integers(0, 2 * n, (TABLES, SAMPLED))
        keys += [mix(seen[:, p[0]] + mix(seen[:, p[1]] + mix(seen[:, p[2]]))) for p in places]
    return np.column_stack(keys)


def closest(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Fewest edits between the item and any part of ``text``, with the part's start and end."""
    m = len(text)
    places = np.arange(m + 1)
    cost, start = np.zeros(m + 1, np.int64), places.copy()
    for k, word in enumerate(item, 1):
        change = np.concatenate(([k], cost[:-1] + (text != word)))
        drop = cost + 1
        best = np.minimum(change, drop)
        origin = np.where(change <= drop, np.concatenate(([0], start[:-1])), start)
        # Extra words of the text: carry the best total so far, one edit per word.
        reach = best - places
        least = np.minimum.accumulate(reach)
        source = np.maximum.accumulate(np.where(reach == least, places, 0))
        cost, start = least + places, origin[source]
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), end


def runs_of(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` words in a row."""
    total = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for k in range(n if len(total) else 0):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(total)])
    return total


class ItemIndex:
    """Benchmark items by the word triples of their pieces and by the samples of the pieces' walks."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        words = [(i, word_hashes(t)) for i, t in items if i is not None]
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for i, w in words:
            if 0 < len(w) < LEAST_WORDS:
                self.short[len(w)][int(runs_of(w, len(w))[0])].append(i)
        self.short = {n: dict(known) for n, known in self.short.items()}
        self.items = [(i, w) for i, w in words if len(w) >= LEAST_WORDS]
        # (item, first word) of every piece.
        self.pieces, texts = [], []
        for k, (_, w) in enumerate(self.items):
            count = -(-len(w) // PIECE_WORDS)
            cuts = [len(w) * c // count for c in range(count + 1)]
            self.pieces += [(k, a) for a in cuts[:-1]]
            texts += [w[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        self.sizes = np.array([len(w) for w in texts], np.int64)
        self.needed = np.maximum(1, self.sizes - 2 - 3 * (MOST_EDITS * self.sizes).astype(np.int64))
        found = [triples(w) for w in texts]
        values = np.concatenate([np.empty(0, np.uint64), *found])
        order = np.argsort(values, kind="stable")
        self.values = values[order]
        self.owner = np.repeat(np.arange(len(found)), [len(x) for x in found])[order]
        self.place = np.concatenate([np.empty(0, np.int64), *(np.arange(len(x)) for x in found)])[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[values >> np.uint64(64 - _FILTER_BITS)] = True
        self.tables: dict[int, dict[tuple[int, int], list[int]]] = {}
        by_size = defaultdict(list)
        for k, n in enumerate(self.sizes):
            by_size[int(n)].append(k)
        for n, members in by_size.items():
            table = self.tables[n] = defaultdict(list)
            for k, keys in zip(members, walk_samples(np.array([texts[k] for k in members])), strict=True):
                for slot, key in enumerate(keys.tolist()):
                    table[slot, key].append(k)

    def _starts(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Per piece length, where windows could begin that share enough triples with a piece."""
        found = triples(words)
        at = np.flatnonzero(self.maybe[found >> np.uint64(64 - _FILTER_BITS)])
        low, high = (np.searchsorted(self.values, found[at], side) for side in ("left", "right"))
        at, low, n = at[high > low], low[high > low], (high - low)[high > low]
        if not len(at):
            return
        rows = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        owner, start = self.owner[rows], np.repeat(at, n) - self.place[rows]
        enough = np.bincount(owner, minlength=len(self.pieces))[owner] >= self.needed[owner]
        for size in np.unique(self.sizes[owner[enough]]):
            yield int(size), np.unique(np.maximum(start[enough & (self.sizes[owner] == size)], 0))

    def leaks(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item_id, first word, word after the last, edits) of the closest passage of every item found."""
        words = word_hashes(text)
        found = self._exact(words)
        for item, starts in self._candidates(words).items():
            item_id, wanted = self.items[item]
            limit = int(MOST_EDITS * len(wanted))
            places = np.unique(starts)
            # Starts near each other are verified together.
            close = np.split(places, np.flatnonzero(np.diff(places) > limit) + 1)
            best = None
            for near in close:
                first = max(0, int(near[0]) - limit)
                edits, a, b = closest(wanted, words[first : max(0, int(near[-1]) + len(wanted) + limit)])
                if edits <= limit and (best is None or edits < best[2]):
                    best = first + a, first + b, edits
                if edits == 0:
                    break
            if best is not None:
                found.append((item_id, *best))
        return sorted(found)

    def _exact(self, words: np.ndarray) -> list[tuple[int, int, int, int]]:
        """The first place of every short item."""
        found = []
        for n, known in self.short.items():
            runs = runs_of(words, n)
            values, places = np.unique(runs, return_index=True)
            wanted = np.isin(values, np.fromiter(known, np.uint64, len(known)))
            for value, place in zip(values[wanted].tolist(), places[wanted].tolist(), strict=True):
                found += [(i, place, place + n, 0) for i in known[value]]
        return found

    def _candidates(self, words: np.ndarray) -> dict[int, list[int]]:
        """Where items could begin, by the pieces whose samples match a window."""
        candidates: dict[int, list[int]] = defaultdict(list)
        for size, starts in self._starts(words) if self.items else ():
            padded = np.concatenate([words, np.zeros(size, np.uint64)])
            for k in range(0, len(starts), 4096):
                block = starts[k : k + 4096]
                for start, keys in zip(block.tolist(), walk_samples(padded[block[:, None] + np.arange(size)]).tolist(), strict=True):
                    for piece in {p for slot, key in enumerate(keys) for p in self.tables[size].get((slot, key), ())}:
                        item, before = self.pieces[piece]
                        candidates[item].append(start - before)
        return candidates


def item_blocks(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over blocks of at most ``BLOCK_ITEMS`` items; nearly every benchmark is one block."""
    block: list[tuple[int, str]] = []
    for row in items.select("item_id", "text").toLocalIterator():
        block.append((row[0], row[1]))
        if len(block) == BLOCK_ITEMS:
            yield ItemIndex(block)
            block = []
    yield ItemIndex(block)


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id, place in words and edits of every benchmark item found in a document."""
    found = None
    for index in item_blocks(items):
        sent = docs.sparkSession.sparkContext.broadcast(index)
        part = map_texts(docs, "doc_id", "text", lambda t, sent=sent: (sent.value.leaks(t),), f"leaks {LEAKS}")
        part = part.select("doc_id", F.inline("leaks"))
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for index in item_blocks(items):
        sent = docs.sparkSession.sparkContext.broadcast(index)
        clean = text_udf(docs, lambda t, sent=sent: not sent.value.leaks(t), "boolean")
        docs = docs.filter(clean(docs["text"]))
    return docs


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
