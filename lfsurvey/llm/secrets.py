r"""Secrets in texts, also those under layers of encoding.

A text is searched for assignments to secret-like names, cloud access keys and
long hexadecimal strings.  Then its encoded parts are decoded into further layers,
which go on a worklist, are searched in the same way and decoded further, until no
layer brings anything new.  Percent and ``\u`` escapes are decoded in place, so a
secret may lie partly outside them; base64, also over several lines, and compressed
data inside it make a layer of their own.  A layer already seen at its place isn't
opened again, so layers that decode to each other end.  What is found in a layer is
reported at its place in the text, where an encoded part counts as a whole.
Compressed data of more than 16 MB are searched in parts that overlap by 4 MB; only a
secret or an encoded part longer than that may be seen in pieces.
"""

from __future__ import annotations

import base64
import binascii
import re
import urllib.parse
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

PERCENT = re.compile(r"(?:[A-Za-z0-9._~+/=:-]|%[0-9A-Fa-f]{2})*%[0-9A-Fa-f]{2}(?:[A-Za-z0-9._~+/=:-]|%[0-9A-Fa-f]{2})*")
ESCAPES = re.compile(r"(?:[A-Za-z0-9._~+/=:-]*\\u[0-9a-fA-F]{4})+[A-Za-z0-9._~+/=:-]*")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]+)*={0,2}")
LINE = re.compile(r"[^ \t\r\n]+")
WINDOW, OVERLAP = 1 << 24, 1 << 22  # bytes
COMPRESSED = (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda")


def scan(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and kind of the secrets that stand openly in ``text``; of one kind they don't overlap."""
    for m in ASSIGN.finditer(text):
        if m.end(1) - m.start(1) >= 12:
            yield m.start(), m.end(), "assign"
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for m in pattern.finditer(text):
            yield m.start(), m.end(), kind


def _opened(data: bytes) -> Iterator[bytes]:
    """What the compressed streams at the start of ``data`` hold, or ``data`` itself where none can be read.

    More than ``WINDOW`` bytes come in parts that share ``OVERLAP`` bytes, so a short text
    that unpacks to gigabytes costs time but not memory.
    """
    rest, held, new, opened = data, b"", False, False
    while rest.startswith(COMPRESSED):
        stream = zlib.decompressobj(wbits=47)
        try:
            while part := stream.decompress(rest, WINDOW - len(held)):
                held, rest, new, opened = held + part, stream.unconsumed_tail, True, True
                if len(held) == WINDOW:
                    yield held
                    held, new = held[-OVERLAP:], False
        except zlib.error:
            break
        rest = stream.unused_data
    if new or not opened:
        yield held or data


def _unpacked(data: bytes) -> Iterator[bytes]:
    """What ``data`` hold when all layers of compression are gone; data that unpack to themselves stay packed."""
    known, work = set(), [iter([data])]
    while work:
        part = next(work[-1], None)
        if part is None:
            work.pop()
        elif part.startswith(COMPRESSED) and (mark := sha256(part).digest()) not in known:
            known.add(mark)
            work.append(_opened(part))
        else:
            yield part


@dataclass(frozen=True)
class Layer:
    """A decoded text and where its pieces stand in the original.

    Piece ``i`` begins at ``begins[i]``.  It is either copied from ``places[i][0]`` on,
    with ``None`` as the end, or decoded from all of ``places[i]``.
    """

    text: str
    begins: list[int]
    places: list[tuple[int, int | None]]

    def place(self, start: int, end: int) -> tuple[int, int]:
        """Where ``[start, end)``, which isn't empty, stands in the original."""
        i, j = bisect_right(self.begins, start) - 1, bisect_right(self.begins, end - 1) - 1
        (first, decoded), (last, close) = self.places[i], self.places[j]
        return (first + start - self.begins[i] if decoded is None else first,
                last + end - self.begins[j] if close is None else close)

    def found(self) -> Iterator[tuple[int, int, str]]:
        for start, end, kind in scan(self.text):
            yield *self.place(start, end), kind

    def decoded(self, pattern: re.Pattern, decode: Callable[[str], str]) -> tuple[Layer, list[Layer]]:
        """This layer with the matches of ``pattern`` decoded in place, and each of them alone."""
        texts, begins, places, alone = [], [], [], []
        size = at = 0
        for m in [*pattern.finditer(self.text), None]:
            start = m.start() if m else len(self.text)
            i = bisect_right(self.begins, at) - 1
            while at < start:
                end = min(start, self.begins[i + 1]) if i + 1 < len(self.begins) else start
                first, close = self.places[i]
                begins.append(size)
                places.append((first + at - self.begins[i], None) if close is None else (first, close))
                texts.append(self.text[at:end])
                size, at, i = size + end - at, end, i + 1
            if m and (plain := decode(m[0])):
                part = Layer(plain, [0], [self.place(m.start(), m.end())])
                alone.append(part)
                begins.append(size)
                places += part.places
                texts.append(plain)
                size += len(plain)
            at = m.end() if m else at
        return Layer("".join(texts), begins, places), alone


def _unquoted(run: str) -> str:
    return urllib.parse.unquote(run, errors="replace")


def _unescaped(run: str) -> str:
    plain = re.sub(r"\\u([0-9a-fA-F]{4})", lambda c: chr(int(c[1], 16)), run)
    return plain.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _payloads(block: re.Match) -> Iterator[tuple[int, int, str]]:
    """Start, end and characters of what may be one base64 text in a block of lines.

    Each long line may be one.  Wrapped texts have lines of one width, but the last may be
    shorter, and the first too if something else stands before it.
    """
    lines = [(m.start() + block.start(), m.end() + block.start(), m[0]) for m in LINE.finditer(block[0])]
    for i, (start, end, line) in enumerate(lines):
        if len(line) >= 16:
            yield start, end, line
        if i + 1 == len(lines) or i and len(lines[i - 1][2]) == len(line):
            continue
        width, j = max(len(line), len(lines[i + 1][2].rstrip("="))), i + 1
        while j + 1 < len(lines) and len(lines[j][2]) == width and len(lines[j + 1][2].rstrip("=")) <= width:
            j += 1
        yield start, lines[j][1], "".join(x[2] for x in lines[i:j + 1])


def _base64_layers(text: str) -> Iterator[tuple[int, int, str]]:
    """Start and end of each base64 part of ``text``, with what it decodes to."""
    for block in BASE64.finditer(text):
        for start, end, body in _payloads(block):
            body = body.rstrip("=").replace("-", "+").replace("_", "/")
            if body.isalpha() and (body.islower() or body[1:].islower()):
                continue  # a plain word
            body = body[:len(body) - (len(body) % 4 == 1)]  # a single character more encodes nothing
            try:
                data = base64.b64decode(body + "=" * (-len(body) % 4))
            except binascii.Error:
                continue
            # whatever isn't text stays in: secrets are ASCII and stand out from it
            for part in _unpacked(data):
                yield start, end, part.decode(errors="replace")


def layers(layer: Layer) -> Iterator[Layer]:
    """What the encoded parts of ``layer`` decode to, one step deep."""
    for sign, pattern, decode in (("%", PERCENT, _unquoted), ("\\u", ESCAPES, _unescaped)):
        if sign in layer.text:
            whole, alone = layer.decoded(pattern, decode)
            if alone:
                yield from alone
                yield whole
    for start, end, plain in _base64_layers(layer.text):
        yield Layer(plain, [0], [layer.place(start, end)])


def find_secrets(text: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """Open secrets of ``text`` and those found only after decoding, each as sorted (start, end, kind)."""
    openly = sorted(scan(text), key=lambda s: (s[0], KINDS.index(s[2])))
    hidden, seen = set(), set()
    work = [layers(Layer(text, [0], [(0, None)]))]
    while work:  # deepest first, so that only one layer of each depth is held
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        known = (*layer.place(0, len(layer.text)), sha256(layer.text.encode(errors="surrogatepass")).digest())
        if known not in seen:
            seen.add(known)
            hidden.update(layer.found())
            work.append(layers(layer))
    return openly, sorted(hidden - set(openly), key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])


def scan_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` with ``open`` and ``hidden``: spans (start, end, kind) of secrets in ``text``.

    Positions count code points, the end is exclusive.  A null text has none.
    """
    def run(batches):
        for batch in batches:
            found = [find_secrets(t or "") for t in batch.column("text").to_pylist()]
            spans = [pa.array([[dict(zip(("start", "end", "kind"), s)) for s in part[i]] for part in found],
                              pa.list_(SPAN)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *spans], ["doc_id", "open", "hidden"])

    span = "array<struct<start:bigint,end:bigint,kind:string>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, open {span}, hidden {span}")
