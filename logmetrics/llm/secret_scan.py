"""Find credentials in texts, also under nested encodings.

Each text starts a worklist.  A layer is scanned as it is; then every encoding in
it is undone, which gives new layers: percent and Unicode escapes for the layer as
a whole, base64 runs and the compressed data in them one by one.  A run may start
in the middle of a path or a wrapped line, so it is decoded from each of its first four
characters, and lines are read both alone and joined.  This goes on until nothing new
appears.  Each character of a layer remembers which characters
of the document it comes from, so findings are spans of the document itself.
"""

from __future__ import annotations

import binascii
import re
import zlib
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+|\\x[0-9A-Fa-f]{2}|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}")
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:\r?\n[A-Za-z0-9+/_-]++)+")
_COMPRESSED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
#: The shortest credential has 14 characters, all ASCII; so has any encoding of one.
_READABLE = re.compile(rb"[\t\n\r\x20-\x7e]{14,}")
_URL_SAFE = bytes.maketrans(b"-_", b"+/")
INFLATE_BYTES = 1 << 20


class Layer(NamedTuple):
    """A text and, for each character, the span of the document it comes from."""

    text: str
    starts: np.ndarray
    ends: np.ndarray


def scan(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the credentials that stand in ``text`` as they are."""
    found = [(*m.span(), 0) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    found += [(*m.span(), 1) for m in _ACCESS.finditer(text)]
    found += [(*m.span(), 2) for m in _HEX.finditer(text)]
    return found


def _unescaped(m: re.Match) -> str:
    code = m[0]
    try:
        if code.startswith("\\u"):
            return bytes.fromhex(code.replace("\\u", "")).decode("utf-16-be")
        if code.startswith("\\x"):
            return chr(int(code[2:], 16))
        return chr(int(code[3:-1], 16) if code[2] in "xX" else int(code[2:-1]))
    except (ValueError, OverflowError):
        return code


def _percent_decoded(m: re.Match) -> str:
    try:
        return unquote_to_bytes(m[0]).decode()
    except UnicodeDecodeError:
        return m[0]


def _replaced(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer with all matches decoded; a decoded character comes from its whole match."""
    parts, starts, ends, at = [], [], [], 0
    for m in pattern.finditer(layer.text):
        new = decode(m)
        if new == m[0]:
            continue
        a, b = m.span()
        parts += [layer.text[at:a], new]
        # escapes of equal width map one by one
        cuts = a + np.arange(len(new) + 1) * (b - a) // len(new)
        starts += [layer.starts[at:a], layer.starts[cuts[:-1]]]
        ends += [layer.ends[at:a], layer.ends[cuts[1:] - 1]]
        at = b
    if not parts:
        return None
    return Layer("".join([*parts, layer.text[at:]]), np.concatenate([*starts, layer.starts[at:]]), np.concatenate([*ends, layer.ends[at:]]))


def _inflated(stream, data: memoryview):
    """What compressed data holds, as far as it is intact, in parts of a megabyte or more.
    Parts end at a space and begin with the last words of the part before, since a name
    and its value may have spaces between them."""
    rest = bytearray()
    try:
        while not stream.eof:
            part = stream.decompress(data, INFLATE_BYTES)
            data = stream.unconsumed_tail
            if not part:
                break
            rest += part
            if len(rest) >= INFLATE_BYTES and (at := rest.rfind(b" ", len(rest) - len(part))) >= 0:
                words = rest[:at].rsplit(None, 3)
                if len(words) == 4:
                    yield bytes(rest[:at])
                    del rest[: len(words[0])]
    except zlib.error:
        pass
    yield bytes(rest)


def _unwrapped(layer: Layer):
    """The layers inside ``layer``."""
    if "%" in layer.text and (new := _replaced(layer, _PERCENT, _percent_decoded)):
        yield new
    if ("\\" in layer.text or "&#" in layer.text) and (new := _replaced(layer, _ESCAPE, _unescaped)):
        yield new
    for pattern in (_BASE64, _WRAPPED):
        for m in pattern.finditer(layer.text):
            yield from _decoded(layer, m)


def _decoded(layer: Layer, m: re.Match):
    """The readable parts of a base64 run, and of compressed data anywhere in it."""
    run = np.frombuffer(m[0].encode(), np.uint8)
    at = np.flatnonzero(run > 13)  # without line breaks
    if len(at) < 16:
        return
    run, at = run[at].tobytes().translate(_URL_SAFE), at + m.start()
    for skip in range(4):
        part = run[skip : len(run) - ((len(run) - skip) % 4 == 1)]
        data = binascii.a2b_base64(part + b"=" * (-len(part) % 4))
        for t in _READABLE.finditer(data):
            byte = np.arange(*t.span())
            yield Layer(t[0].decode(), layer.starts[at[skip + byte * 8 // 6]], layer.ends[at[skip + (8 * byte + 7) // 6]])
        done = 0
        for c in _COMPRESSED.finditer(data):
            if c.start() < done:
                continue
            stream = zlib.decompressobj(47)
            first, last = layer.starts[at[skip + c.start() * 8 // 6]], layer.ends[at[-1]]
            for text in _inflated(stream, memoryview(data)[c.start() :]):
                for t in _READABLE.finditer(text):
                    yield Layer(t[0].decode(), np.broadcast_to(first, len(t[0])), np.broadcast_to(last, len(t[0])))
            if stream.eof:
                done = len(data) - len(stream.unused_data)


def find_secrets(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """(start, end, kind) of the plain findings, and of all findings, both in order."""
    plain = sorted(scan(text), key=lambda s: (s[0], s[2]))
    if not ("%" in text or "\\" in text or "&#" in text or _BASE64.search(text) or _WRAPPED.search(text)):
        return plain, plain
    found, here = set(plain), np.arange(len(text))
    work, seen = [Layer(text, here, here + 1)], {(text, 0, len(text))}
    while work:
        for new in _unwrapped(work.pop()):
            if not new.text or (key := (new.text, int(new.starts[0]), int(new.ends[-1]))) in seen:
                continue  # met before at this place: a cycle or a second way to the same layer
            seen.add(key)
            found |= {(int(new.starts[a]), int(new.ends[b - 1]), kind) for a, b, kind in scan(new.text)}
            work.append(new)
    return plain, sorted(found, key=lambda s: (s[0], s[2], s[1]))


def scan_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, plain, all): findings as arrays of (start, end, kind), in code points of the text.

    ``plain`` are those that stand in the text itself; ``all`` adds those under
    encodings.  Null and empty texts have none; every document has a row.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    row = lambda spans: [{"start": a, "end": b, "kind": KINDS[k]} for a, b, k in spans]

    def run(batches):
        for batch in batches:
            found = [find_secrets(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([row(p) for p, _ in found], kind), pa.array([row(a) for _, a in found], kind)], ["doc_id", "plain", "all"]
            )

    spans = "array<struct<start:long,end:long,kind:string>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, plain {spans}, all {spans}")
