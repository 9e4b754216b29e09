"""Find secrets in texts, also behind URL, Unicode, base64 and compression layers.

The text is scanned as it stands and again each time its escapes are decoded
in place.  Base64 blobs, inflated where they hold compressed data, are layers
of their own and are unwrapped in the same way.  Each distinct layer is read
once, but its secrets are reported at every place where it occurs.  A layer
inside itself ends the search there.  Every span points into the original
text: to the characters that hold the secret, or to the whole blob where
compression leaves no such place; then several secrets share a span.

Base64 wrapped into lines is one blob.  Lines shorter than ``LEAST_WRAPPED``
are only joined where compressed data goes on, since they are often texts of
their own.  A blob can begin after a '/', '-' or '_', as in a path.

A blob that would inflate beyond ``MOST_INFLATED`` bytes is not unwrapped but
reported itself, as kind ``oversized``.  A missing text counts as empty;
repeated rows give repeated results; other columns are ignored.
"""

from __future__ import annotations

import binascii
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Buffer, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from vulnforge.llm.spans import SPAN_TYPE, digest_columns
from vulnforge.llm.texts import map_texts, read_table

KINDS = ("assign", "access", "hex", "oversized")
MOST_INFLATED = 1 << 26
PIECE = 1 << 16
LEAST_BLOB = 16
LEAST_WRAPPED = 60
PATTERNS = {
    "assign": re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{32,}"),
}

_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
_BLOB = re.compile(r"[A-Za-z0-9+/_-]{%d,}(?:\r?\n[\t ]*[A-Za-z0-9+/_-]+)*={0,2}" % LEAST_BLOB)
_LINE = re.compile(r"[A-Za-z0-9+/_-]+=*")
_SEPARATOR = re.compile(r"[/_-]")
_CONTROL = re.compile(rb"[\x00-\x08\x0b\x0c\x0e-\x1f]")


def scan(text: str) -> list[tuple[str, int, int]]:
    """Spans of one layer: values of 8 or more characters, access ids of 16 or more, hex runs of 32 or more."""
    found = [("assign", *m.span()) for m in PATTERNS["assign"].finditer(text) if m.end(1) - m.start(1) >= 8]
    found += [("access", *m.span()) for m in PATTERNS["access"].finditer(text) if m.end() - m.start() >= 16]
    return found + [("hex", *m.span()) for m in PATTERNS["hex"].finditer(text)]


def _unescape(run: str) -> list[tuple[str, int, int]]:
    """(character, start, end) of what a run of escapes stands for; bytes that are no text become U+FFFD one by one."""
    if run.startswith("\\u"):
        decoded, width = bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "surrogatepass"), 6
    else:
        decoded = bytes.fromhex(run.replace("%", "").replace("\\x", "")).decode("utf-8", "surrogateescape")
        width = 3 if run[0] == "%" else 4
    out, at = [], 0
    for c in decoded:
        is_text = not "\ud800" <= c <= "\udfff"
        units = 1 if not is_text else len(c.encode("utf-16-be")) // 2 if width == 6 else len(c.encode())
        out.append((c if is_text else "\ufffd", at, at + units * width))
        at += units * width
    return out


def _without_escapes(text: str, starts: np.ndarray, ends: np.ndarray) -> tuple[str, np.ndarray, np.ndarray] | None:
    """The layer with all escapes decoded in place, or None if it has none."""
    parts, from_, to, last = [], [], [], 0
    for m in _ESCAPES.finditer(text):
        chars = _unescape(m[0])
        parts += [text[last : m.start()], "".join(c for c, _, _ in chars)]
        from_ += [starts[last : m.start()], starts[[m.start() + a for _, a, _ in chars]]]
        to += [ends[last : m.start()], ends[[m.start() + b - 1 for _, _, b in chars]]]
        last = m.end()
    if not parts:
        return None
    return "".join([*parts, text[last:]]), np.concatenate([*from_, starts[last:]]), np.concatenate([*to, ends[last:]])


def _is_packed(raw: Buffer) -> bool:
    return raw[:2] == b"\x1f\x8b" or raw[:1] == b"\x78" and len(raw) > 1 and int.from_bytes(raw[:2]) % 31 == 0


def _inflate_once(raw: Buffer) -> tuple[bytes | None, int]:
    """What one compressed stream holds, None if too large, and how many bytes it takes; reads no further than its end."""
    stream = zlib.decompressobj(wbits=47)
    out, size, at = [], 0, 0
    while at < len(raw) and not stream.eof:
        out.append(stream.decompress(raw[at : at + PIECE], MOST_INFLATED + 1 - size))
        size += len(out[-1])
        at += PIECE
        if size > MOST_INFLATED:
            return None, len(raw)
    return b"".join(out), min(at, len(raw)) - len(stream.unused_data)


def _inflate(raw: Buffer) -> tuple[Buffer | None, int]:
    """What compressed bytes hold, None if too large, and how many bytes it took; 0 if they are not compressed."""
    used = 0
    while _is_packed(raw):
        try:
            inflated, taken = _inflate_once(raw)
        except zlib.error:
            break
        used = used or taken
        if not inflated or inflated == raw:
            return inflated, used
        raw = inflated
    return raw, used


def _from_base64(body: str) -> bytes:
    body = body[: len(body) - (len(body) % 4 == 1)]
    return binascii.a2b_base64(body + "=" * (-len(body) % 4))


def _valid_bytes(raw: Buffer) -> int:
    """How many bytes from the start are UTF-8; reads little more than these."""
    at, size = 0, 256
    while at < len(raw):
        piece = bytes(raw[at : at + size])
        try:
            piece.decode("utf-8")
            at += len(piece)
        except UnicodeDecodeError as error:
            is_cut = error.reason == "unexpected end of data" and at + size < len(raw)
            at += error.start
            if not is_cut:
                break
        size *= 2
    return at


def _blob_lines(layer: str) -> Iterator[list[tuple[int, int]]]:
    """The lines of every base64 blob: all of one length, except a shorter last and a first with something before it."""
    for m in _BLOB.finditer(layer):
        lines = [x.span() for x in _LINE.finditer(layer, *m.span())]
        sizes = [b - a for a, b in lines]
        first = 0
        for k in range(1, len(lines) + 1):
            if k == len(lines) or sizes[k] > sizes[k - 1] or sizes[k] % 4 or k > first + 1 and sizes[k - 1] != sizes[first + 1]:
                yield lines[first:k]
                first = k


def _texts_in(blob: str, line_ends: list[int]) -> list[tuple[int, int, str | None, bool]]:
    """(start, end, text, inflated) of what a blob without line breaks holds; the text is None if it is too large."""
    body = blob.rstrip("=").replace("-", "+").replace("_", "/")
    found, free, broken = [], 0, [-1] * 4
    # From any start, the bytes are the rest of those from the first start of the same alignment.
    decoded: dict[int, memoryview] = {}
    for start in sorted({0, *line_ends[:-1], *(m.end() for m in _SEPARATOR.finditer(blob))}):
        # What cannot be read from one start cannot from a later one of the same alignment either.
        if start < free or len(body) - start < LEAST_BLOB or start <= broken[start % 4]:
            continue
        head = _from_base64(body[start : start + 64])
        if not _is_packed(head) and _valid_bytes(head) < len(head) - 3:
            continue
        line = bisect_right(line_ends, start)
        if start % 4 not in decoded:
            decoded[start % 4] = memoryview(_from_base64(body[start % 4 :]))
        raw = decoded[start % 4][start // 4 * 3 :]
        inside, used = _inflate(raw)
        if used:
            free = line_ends[bisect_left(line_ends, min(start + -(-used * 4 // 3), len(body)))]
            if inside is None or _valid_bytes(inside) == len(inside) > 0:
                found.append((start, free, None if inside is None else str(inside, "utf-8"), True))
            continue
        if line_ends[line] - start < LEAST_WRAPPED and line < len(line_ends) - 1:
            raw = _from_base64(body[start : line_ends[line]])
        valid = _valid_bytes(raw)
        reach = start + valid * 4 // 3
        if valid == len(raw):
            last = bisect_left(line_ends, min(reach, len(body)))
            # A word on the next line can look like a last line.
            if last > line and blob[-1] != "=" and _CONTROL.search(raw, (line_ends[last - 1] - start) * 3 // 4):
                last -= 1
        else:
            last = bisect_right(line_ends, reach) - 1
        if last < line:
            broken[start % 4] = reach
            continue
        free = line_ends[last]
        if free - start >= LEAST_BLOB:
            found.append((start, free, str(raw[: -(-(free - start) * 3 // 4)], "utf-8", "ignore"), False))
    return found


def _byte_places(text: str) -> Sequence[int]:
    """Where each character begins in UTF-8, and the end."""
    if text.isascii():
        return range(len(text) + 1)
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.concatenate([[0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))])


@dataclass(frozen=True)
class Encoded:
    """A text in base64 inside a layer: where its blob stands and how places in it map to the layer."""

    text: str | None
    lines: list[tuple[int, int]]
    ends: list[int]
    start: int
    end: int
    bytes_at: Sequence[int] | None

    def place(self, a: int, b: int) -> tuple[int, int]:
        """The part of the layer that holds characters a to b of the text; all of the blob if it was compressed."""
        start, end = self.start, self.end
        if self.bytes_at is not None:
            start, end = start + int(self.bytes_at[a]) * 4 // 3, min(end, start - int(self.bytes_at[b]) * 4 // -3)
        first, last = bisect_right(self.ends, start), bisect_left(self.ends, end)
        return self.lines[first][1] - self.ends[first] + start, self.lines[last][1] - self.ends[last] + end


def _unescaped(text: str) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """The text, and again each time its escapes are decoded in place, with the place of every character."""
    places = np.arange(len(text))
    layer = (text, places, places + 1)
    while layer is not None:
        yield layer
        layer = _without_escapes(*layer) if "%" in layer[0] or "\\" in layer[0] else None


# (start, kind, end, value) of a secret; the kind is its place in ``KINDS``.
Found = dict[tuple[int, int, int, str], None]


class Layers:
    """The layers behind one text, each read once."""

    def __init__(self, text: str, base: list[tuple[str, int, int]]) -> None:
        self.scans = {text: base}
        self.blobs: dict[tuple[str, int], list[tuple[int, int, str | None, bool]]] = {}

    def encoded(self, layer: str) -> Iterator[Encoded]:
        """Everything in base64 in a layer."""
        for lines in _blob_lines(layer):
            blob = "".join(layer[a:b] for a, b in lines)
            ends = list(accumulate(b - a for a, b in lines))
            key = (blob, ends[0])
            if key not in self.blobs:
                self.blobs[key] = _texts_in(blob, ends)
            for start, end, inside, is_inflated in self.blobs[key]:
                yield Encoded(inside, lines, ends, start, end, None if is_inflated else _byte_places(inside))

    def read(self, text: str) -> tuple[Found, list[tuple[Encoded, np.ndarray, np.ndarray]]]:
        """The secrets in a layer itself, and the layers right behind it with the places of the characters around them."""
        own: Found = {}
        inner = []
        for layer, starts, ends in _unescaped(text):
            spans = self.scans.get(layer)
            for kind, a, b in scan(layer) if spans is None else spans:
                own[int(starts[a]), KINDS.index(kind), int(ends[b - 1]), layer[a:b]] = None
            for blob in self.encoded(layer):
                if blob.text is None:
                    a, b = blob.place(0, 0)
                    own[int(starts[a]), KINDS.index("oversized"), int(ends[b - 1]), layer[a:b]] = None
                else:
                    inner.append((blob, starts, ends))
        return own, inner

    def behind(self, text: str) -> Found:
        """The secrets in a layer and in all layers behind it, at their places in this layer."""
        done: dict[str, Found] = {}
        opened: dict[str, tuple[Found, list[tuple[Encoded, np.ndarray, np.ndarray]]]] = {}
        work = [text]
        while work:
            layer = work[-1]
            if layer not in done and layer not in opened:
                opened[layer] = self.read(layer)
                work += [blob.text for blob, _, _ in opened[layer][1] if blob.text not in done and blob.text not in opened]
                continue
            work.pop()
            if layer in done:
                continue
            found, inner = opened.pop(layer)
            for blob, starts, ends in inner:
                # A layer that is still open lies around this one.
                for a, kind, b, value in done.get(blob.text, ()):
                    first, last = blob.place(a, b)
                    found[int(starts[first]), kind, int(ends[last - 1]), value] = None
            done[layer] = found
        return done[text]


def find_secrets(text: str) -> list[tuple[str, int, int, str, float, bool]]:
    """(kind, start, end, value, score, base) of every secret, by start, then kind as listed, then end.

    ``base`` marks spans of the text as it stands; the others lie behind at
    least one layer, their value is the decoded one and their score is lower.
    """
    base = scan(text)
    plain = {(a, KINDS.index(kind), b) for kind, a, b in base}
    hidden = [f for f in Layers(text, base).behind(text) if f[:3] not in plain]
    found = sorted([(*f, text[f[0] : f[2]], True) for f in plain] + [(*f, False) for f in hidden])
    return [(KINDS[kind], a, b, value, 1.0 if is_base else 0.8, is_base) for a, kind, b, value, is_base in found]


def secrets(docs: DataFrame) -> DataFrame:
    """doc_id and ``found``, the array of spans with decoded value and score, for every document."""
    return map_texts(docs, "doc_id", "text", lambda t: (find_secrets(t),), f"found {SPAN_TYPE}")


def secret_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = secrets(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *digest_columns("found", KINDS[:3]))
