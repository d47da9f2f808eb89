"""Secrets in text, also where they hide under layers of encoding.

A worklist starts with the text itself. Every URL-escaped, Unicode-escaped or base64 run
(also with a gzip or zlib stream inside) becomes a further layer that is scanned and
unwrapped in turn, until nothing new appears. Each find is mapped back to its place in
the original text.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import text_slices

KINDS = ("assign", "access", "hex")
KEY_NAMES = ("password", "passwd", "secret", "token", "api")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

ESCAPED_BYTES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPED_CHARACTER = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# Encoders wrap long base64 text; its last line may be short.
LINE_BREAK = re.compile(r"[ \t]*\r?\n[ \t]*")
LAST_LINE = re.compile(r"[A-Za-z0-9+/_-]{1,15}={0,2}(?![A-Za-z0-9+/_=-])")
# Characters of a run that show whether readable text or a compressed stream may start there.
HEAD = 24
# Escapes are decoded line by line, as a name and its escaped value may have spaces between them.
LINE = re.compile(r"[^\r\n]+")

# Compressed layers are unpacked and searched in pieces of this many bytes. Each piece repeats
# the end of the one before, so that a secret on the border is whole in one of them.
PIECE, OVERLAP, FEED = 16 << 20, 1 << 16, 1 << 16
UNREADABLE = re.compile("[\x00-\x08\x0e-\x1f\x7f-\x84\x86-\x9f\ud800-\udfff\ufffd]+")

Span = tuple[int, int, int]


class Layer(NamedTuple):
    """Decoded text and, for each character, where it starts and ends in the original."""

    text: str
    starts: np.ndarray
    ends: np.ndarray


def at_one_place(text: str, start: int, end: int) -> Layer:
    """A layer whose characters all come from the same run; the place is stored once."""
    return Layer(text, np.broadcast_to(np.int64(start), len(text)), np.broadcast_to(np.int64(end), len(text)))


def direct_spans(text: str) -> Iterator[Span]:
    """Start, kind number and end of each secret written plainly in ``text``."""
    low = text.lower()
    if any(name in low for name in KEY_NAMES):
        for m in ASSIGN.finditer(text):
            if len(m[1]) >= 6:
                yield m.start(), 0, m.end()
    if "AKIA" in text:
        for m in ACCESS.finditer(text):
            if m.end() - m.start() >= 20:
                yield m.start(), 1, m.end()
    for m in HEX.finditer(text):
        yield m.start(), 2, m.end()


def replaced(layer: Layer, begin: int, end: int, pattern: re.Pattern, decode) -> Layer | None:
    """The run ``begin:end`` with each match decoded; None if nothing decodes."""
    text, starts, ends, at = [], [], [], begin
    for m in pattern.finditer(layer.text, begin, end):
        plain = decode(m)
        if plain is None:
            continue
        text += [layer.text[at : m.start()], plain]
        step = (m.end() - m.start()) // len(plain) if (m.end() - m.start()) % len(plain) == 0 else 0
        first = m.start() + step * np.arange(len(plain))
        starts += [layer.starts[at : m.start()], layer.starts[first]]
        ends += [layer.ends[at : m.start()], layer.ends[first + step - 1 if step else np.full(len(plain), m.end() - 1)]]
        at = m.end()
    if not text:
        return None
    whole = "".join([*text, layer.text[at:end]])
    if not layer.starts.strides[0]:
        return at_one_place(whole, layer.starts[0], layer.ends[0])
    return Layer(whole, np.concatenate([*starts, layer.starts[at:end]]), np.concatenate([*ends, layer.ends[at:end]]))


def unescaped_bytes(m: re.Match) -> str | None:
    try:
        return bytes.fromhex(m[0].replace("%", "")).decode("utf-8")
    except UnicodeDecodeError:
        return None


def unescaped_character(m: re.Match) -> str:
    return chr(int(m[1] or m[2], 16))


def is_packed(data: bytes) -> bool:
    """Whether ``data`` starts like a gzip or zlib stream."""
    return data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and int.from_bytes(data[:2], "big") % 31 == 0)


def unpacked(data: bytes | memoryview) -> Iterator[bytes]:
    """``data`` without its gzip or zlib wrapping, in pieces, as far as it can be unpacked."""
    if not is_packed(data):
        yield data
        return
    stream, piece = zlib.decompressobj(wbits=47), b""
    try:
        for at in range(0, len(data), FEED):
            rest = data[at : at + FEED]
            while rest and not stream.eof:
                piece += stream.decompress(rest, PIECE)
                rest = stream.unconsumed_tail
                if len(piece) >= PIECE:
                    yield piece
                    piece = piece[-OVERLAP:]
    except zlib.error:
        pass
    yield piece


def readable(text: str) -> bool:
    """Whether at least three quarters of the characters are readable."""
    return 4 * len(UNREADABLE.sub("", text)) >= 3 * len(text) > 0


def base64_bytes(run: str) -> bytes:
    body = run.rstrip("=").translate({45: 43, 95: 47})
    body = body[: len(body) - (len(body) % 4 == 1)]
    return base64.b64decode(body + "=" * (-len(body) % 4))


def texts_in(data: bytes | memoryview) -> Iterator[str]:
    """The pieces of ``data``, unpacked if need be, that are mostly readable text."""
    for piece in unpacked(data):
        text = str(piece, "utf-8", "replace")
        if readable(text):
            yield text


class Unshifted:
    """A base64 run decoded from its first, second, third or fourth character.

    Text that starts further on, behind a path, is in one of the four. Each is decoded
    once, however many slashes the run has.
    """

    def __init__(self, run: str, shift: int):
        self.data = memoryview(base64_bytes(run[shift:]))
        codes = np.frombuffer(str(self.data, "utf-8", "surrogateescape").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        escaped = (codes >= 0xDC80) & (codes <= 0xDCFF)
        sizes = np.where(escaped, 1, np.searchsorted((0x80, 0x800, 0x10000), codes, side="right") + 1)
        control = (codes < 0x20) & ((codes < 9) | (codes > 13)) | (codes >= 0x7F) & (codes < 0xA0) & (codes != 0x85)
        self.places = np.concatenate([[0], np.cumsum(sizes)]).astype(np.uint32)
        self.unreadable = np.concatenate([[0], np.cumsum(escaped | control)]).astype(np.uint32)

    def has_text(self, begin: int, end: int) -> bool:
        """Whether at least three quarters of the characters between two bytes are readable."""
        first, last = np.searchsorted(self.places, np.array((begin, min(end, len(self.data))), dtype=np.uint32))
        return 4 * int(self.unreadable[last] - self.unreadable[first]) <= last - first > 0


def base64_texts(run: str) -> tuple[int, Iterator[str]] | None:
    """Where readable text starts in a run, and the text: at its start, or after the slashes of a path."""
    decoded: dict[int, Unshifted] = {}
    at = 0
    while len(run) - at >= 16:
        if at % 4 not in decoded:
            decoded[at % 4] = Unshifted(run, at % 4)
        source, begin = decoded[at % 4], at // 4 * 3
        data = source.data[begin:]
        if is_packed(data) or (source.has_text(begin, begin + HEAD // 4 * 3) or not at) and source.has_text(begin, len(source.data)):
            texts = texts_in(data)
            first = next(texts, None)
            if first is not None:
                return at, chain([first], texts)
        at = run.find("/", at) + 1
        if not at:
            break
    return None


def wrapped_base64(text: str, runs: list[re.Match]) -> Iterator[tuple[int, int, Iterator[str]]]:
    """Start, end and decoded texts of base64 that goes on over several lines.

    All lines but the first, which may follow other text, and the last have the same length.
    """
    chains: list[list[tuple[int, int]]] = []
    for run in runs:
        gap = LINE_BREAK.match(text, chains[-1][-1][1]) if chains else None
        if gap and gap.end() == run.start() and text[gap.start() - 1] != "=":
            chains[-1].append(run.span())
        else:
            chains.append([run.span()])
    for lines in chains:
        gap = LINE_BREAK.match(text, lines[-1][1])
        if gap and text[gap.start() - 1] != "=" and (last := LAST_LINE.match(text, gap.end())):
            lines.append(last.span())
        sizes = [len(text[a:b].rstrip("=")) for a, b in lines]
        i = 0
        while i + 1 < len(lines):
            stop = i + 1
            while stop < len(lines) and sizes[stop] == sizes[i + 1]:
                stop += 1
            ends = [stop + 1, stop] if stop < len(lines) and sizes[stop] < sizes[i + 1] else [stop]
            for end in ends:
                texts = texts_in(base64_bytes("".join(text[a:b] for a, b in lines[i:end])))
                first = next(texts, None)
                if first is not None:
                    yield lines[i][0], lines[end - 1][1], chain([first], texts)
                    i = end - 1
                    break
            i += 1
            while i < stop - 1 and sizes[i] == sizes[i - 1]:
                i += 1


def inner_layers(layer: Layer) -> Iterator[Layer]:
    """What one step of decoding finds inside a layer."""
    for mark, pattern, decode in (("%", ESCAPED_BYTES, unescaped_bytes), ("\\", ESCAPED_CHARACTER, unescaped_character)):
        if mark in layer.text and pattern.search(layer.text):
            for run in LINE.finditer(layer.text):
                if mark in run[0] and (found := replaced(layer, run.start(), run.end(), pattern, decode)):
                    yield found
    runs = [*BASE64.finditer(layer.text)]
    found = ((run.start() + part[0], run.end(), part[1]) for run in runs if (part := base64_texts(run[0])))
    for begin, stop, texts in chain(found, wrapped_base64(layer.text, runs)):
        for text in texts:
            yield at_one_place(text, layer.starts[begin], layer.ends[stop - 1])


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Plainly written secrets, and all secrets with those in decoded layers, by place.

    A layer seen before at the same place is not unwrapped again, so the search ends. Layers
    are unwrapped one by one, so only those around the current one are in memory.
    """
    plain = sorted(direct_spans(text))
    spans, seen = set(plain), set()
    places = np.arange(len(text) + 1)
    work = [inner_layers(Layer(text, places[:-1], places[1:]))]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        key = (blake2b(layer.text.encode("utf-8", "surrogatepass")).digest(), int(layer.starts[0]))
        if key not in seen:
            seen.add(key)
            spans.update((int(layer.starts[a]), kind, int(layer.ends[b - 1])) for a, kind, b in direct_spans(layer.text))
            work.append(inner_layers(layer))
    return plain, sorted(spans)


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def named(spans: list[Span]) -> list[dict]:
    return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans]


def span_batches(batches) -> Iterator[pa.RecordBatch]:
    for rows, _, _ in text_slices(batches):
        found = [find_secrets(text or "") for text in rows.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [rows.column("id"), *(pa.array([named(f[i]) for f in found], SPANS) for i in (0, 1))], ["doc_id", "plain", "spans"]
        )


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find assigned passwords and tokens, access key ids and long hexadecimal strings.

    Returns ``doc_id``, ``plain`` (secrets written as they are) and ``spans`` (those and all
    found in decoded layers): arrays of ``kind``, ``start`` and ``end`` in code points, end
    exclusive, ordered by place. A secret inside base64 covers the whole encoded run. Null and
    empty texts have none; repeated rows are scanned each for itself; other columns are ignored.
    """
    kind = "array<struct<kind:string,start:bigint,end:bigint>>"
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(span_batches, f"doc_id {id_type}, plain {kind}, spans {kind}")


def redacted(text: str | None) -> str | None:
    """``text`` with each secret replaced by its kind in brackets; overlapping ones become one."""
    if not text:
        return text
    parts, at = [], 0
    for start, kind, end in find_secrets(text)[1]:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_batches(batches, text_column: str) -> Iterator[pa.RecordBatch]:
    for rows, _, _ in text_slices(batches, text_column):
        column = pa.array([redacted(t) for t in rows.column(text_column).to_pylist()], pa.string())
        yield rows.set_column(rows.schema.get_field_index(text_column), text_column, column)


def redact_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows and columns with every secret in the text replaced by its kind."""
    return docs.mapInArrow(lambda b: redact_batches(b, text_column), docs.schema)
