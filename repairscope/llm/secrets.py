"""Secrets in texts, also inside nested encoded layers."""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import zstandard
from pyspark.sql import DataFrame

from repairscope.llm.common import map_columns

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{24,}")
# Signs encoded over and over, as %252525 or \\u005cu005cu005c, are taken down to two levels in one step.
DEEP = {"%": re.compile("(%25)(?:25){2,}"), "\\": re.compile(r"(\\u005c)(?:u005c){2,}|(\\x5c)(?:x5c){2,}", re.IGNORECASE)}
PERCENT = re.compile("(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
SIMPLE = {"n": "\n", "r": "\r", "t": "\t", "a": "\a", "b": "\b", "f": "\f", "v": "\v", "0": "\0", "\\": "\\", "'": "'", '"': '"'}
ANY_ESCAPE = re.compile(ESCAPE.pattern + r"""|\\([nrtabfv0\\'"])""")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# A further line of wrapped Base64, with nothing else on it.
NEXT_LINE = re.compile(r"\r?\n[\x20\t]*([A-Za-z0-9+/_-]+={0,2})(?=[\x20\t]*(?:[\r\n\"'<)]|$))")
UNPACKERS = ((b"\x1f\x8b", lambda: zlib.decompressobj(31)), (b"x\x01", zlib.decompressobj), (b"x\x5e", zlib.decompressobj),
             (b"x\x9c", zlib.decompressobj), (b"x\xda", zlib.decompressobj), (b"BZh", bz2.BZ2Decompressor),
             (b"\xfd7zXZ", lzma.LZMADecompressor), (b"\x28\xb5\x2f\xfd", lambda: zstandard.ZstdDecompressor().decompressobj()))
FED_AT_ONCE = 256
PIECE, OVERLAP = 16_000_000, 1_000_000
MAGIC = re.compile(b"|".join(re.escape(magic) for magic, _ in UNPACKERS))
# Any secret, and any encoding of one, has at least twelve such characters in a row.
WORTH_A_LOOK = re.compile(rb"[\t\n\r -~]{12}|" + MAGIC.pattern)


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the secrets that stand in the text as it is."""
    spans = []
    low = text.lower()
    if any(word in low for word in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def _text(raw: bytes) -> str:
    """The bytes as text; those that aren't UTF-8 become surrogates, from which ``_raw`` restores them."""
    return raw.decode("utf-8", "surrogateescape")


def _raw(text: str) -> bytes:
    try:
        return text.encode("utf-8", "surrogateescape")
    except UnicodeEncodeError:  # other surrogates, from escapes
        return re.sub("[\ud800-\udc7f\udd00-\udfff]", "?", text).encode("utf-8", "surrogateescape")


def _streams(raw: memoryview, at: int) -> Iterator[tuple[bytes, int]]:
    """Unpack the compressed streams that follow each other from a place on, in pieces of some
    megabytes at most: (content, 0), and (b"", end) after each whole stream."""
    while unpacker := next((make for magic, make in UNPACKERS if raw[at:at + 6].tobytes().startswith(magic)), None):
        stream = unpacker()
        try:
            while at < len(raw) and not stream.eof:
                fed = raw[at:at + FED_AT_ONCE]
                at += len(fed)
                if hasattr(stream, "needs_input"):
                    yield stream.decompress(fed, FED_AT_ONCE << 12), 0
                    while not (stream.eof or stream.needs_input):
                        yield stream.decompress(b"", FED_AT_ONCE << 12), 0
                else:
                    yield stream.decompress(fed), 0
        except (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError, EOFError, ValueError):
            return
        at -= len(stream.unused_data)
        # Streams may be padded with zeros.
        while at < len(raw) and raw[at] == 0:
            at += 1
        yield b"", at


def _unpacked(raw: bytes) -> Iterator[tuple[int, int, bytes]]:
    """(start, end, content) of the compressed data anywhere in the bytes.  Streams
    that follow each other are joined; of a damaged stream there is nothing.

    Content longer than ``PIECE`` comes in pieces that overlap by ``OVERLAP``, so memory stays
    the same however much the data unpacks to."""
    at, view = 0, memoryview(raw)
    while found := MAGIC.search(raw, at):
        start, at, length, whole, kept = found.start(), found.start() + 1, 0, 0, []
        for content, end in _streams(view, start):
            if length <= PIECE:
                kept.append(content)
            length += len(content)
            if end:
                at, whole = end, length
        if 0 < whole <= PIECE:
            yield start, at, b"".join(kept)[:whole]
        elif whole:
            kept.clear()
            piece, left, last = bytearray(), whole, b""
            for content, _ in _streams(view, start):
                piece += content[:left]
                left -= min(left, len(content))
                while len(piece) >= PIECE:
                    # Long fillings give equal pieces, which need one look.
                    if piece[:PIECE] != last:
                        last = bytes(piece[:PIECE])
                        yield start, at, last
                    del piece[:PIECE - OVERLAP]
                if not left:
                    yield start, at, bytes(piece)
                    break


def _base64_runs(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, characters) of the Base64 runs, with wrapped lines joined."""
    at = 0
    while found := BASE64.search(text, at):
        lines, at = [found[0]], found.end()
        while not lines[-1].endswith("=") and (line := NEXT_LINE.match(text, at)) and len(line[1].rstrip("=")) <= max(map(len, lines[:2])):
            lines.append(line[1])
            at = line.end()
        yield found.start(), at, "".join(lines).rstrip("=").replace("-", "+").replace("_", "/")


class _Layer:
    """A decoded text whose characters map back to spans of the original text."""

    def __init__(self, text: str, marks: list[int], starts: list[int], ends: list[int], steps: list[int]):
        # Part i begins at marks[i]; its characters stand for the original from
        # starts[i], each for one character (step 1) or all for the whole part (0).
        self.text, self.marks, self.starts, self.ends, self.steps = text, marks, starts, ends, steps

    def original(self, start: int, end: int) -> tuple[int, int]:
        i, j = bisect_right(self.marks, start) - 1, bisect_right(self.marks, end - 1) - 1
        first = self.starts[i] + (start - self.marks[i]) * self.steps[i]
        last = self.starts[j] + (end - self.marks[j]) if self.steps[j] else self.ends[j]
        return first, last

    def replaced(self, parts: list[tuple[int, int, str]]) -> _Layer:
        """The layer with the given (start, end, decoded) parts in place of their source."""
        text, marks, starts, ends, steps, length, at = [], [], [], [], [], 0, 0

        def add(piece: str, start: int, end: int, step: int) -> None:
            nonlocal length
            if piece:
                text.append(piece)
                marks.append(length)
                starts.append(start)
                ends.append(end)
                steps.append(step)
                length += len(piece)

        def copy(start: int, end: int) -> None:
            i = bisect_right(self.marks, start) - 1
            while start < end:
                stop = min(end, self.marks[i + 1] if i + 1 < len(self.marks) else len(self.text))
                first = self.starts[i] + (start - self.marks[i]) * self.steps[i]
                add(self.text[start:stop], first, self.ends[i], self.steps[i])
                start, i = stop, i + 1

        for start, end, decoded in parts:
            copy(at, start)
            add(decoded, *self.original(start, end), 0)
            at = end
        copy(at, len(self.text))
        return _Layer("".join(text), marks, starts, ends, steps)


def _unescaped(escape: re.Match) -> str:
    if escape[1]:
        return chr(int(escape[1], 16))
    return _text(bytes.fromhex(escape[2])) if escape[2] else SIMPLE[escape[3]]


def _decoded_layers(layer: _Layer) -> Iterator[_Layer]:
    """The layers one decoding step below: percent signs, escapes, Base64 and compressed data."""
    text = layer.text
    for sign, deep in DEEP.items():
        parts = [(m.start(), m.end(), m[m.lastindex]) for m in deep.finditer(text)] if sign in text else []
        if parts:
            layer = layer.replaced(parts)
            text = layer.text
    if "%" in text:
        parts = [(m.start(), m.end(), _text(bytes.fromhex(m[0].replace("%", "")))) for m in PERCENT.finditer(text)]
        if parts:
            yield layer.replaced(parts)
    if "\\u" in text or "\\x" in text:
        # Bytes written as a literal also have escapes such as \n; in other texts these may be plain backslashes.
        for escape in (ESCAPE, ANY_ESCAPE):
            parts = [(m.start(), m.end(), _unescaped(m)) for m in escape.finditer(text)]
            if parts:
                yield layer.replaced(parts)

    def below(raw: bytes, start: int, end: int) -> Iterator[_Layer]:
        if WORTH_A_LOOK.search(raw):
            first, last = layer.original(start, end)
            yield _Layer(_text(raw), [0], [first], [last], [0])

    for start, end, body in _base64_runs(text):
        # Characters before the encoded data, as of a path, may have shifted it.
        for shift in range(4):
            part = body[shift:]
            part = part[:-1] if len(part) % 4 == 1 else part
            yield from below(base64.b64decode(part + "=" * (-len(part) % 4)), start, end)
    raw = _raw(text)
    for start, end, content in _unpacked(raw):
        yield from below(content, len(_text(raw[:start])), min(len(_text(raw[:end])), len(text)))


def all_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """(spans in the text itself, these and the spans in decoded layers).

    Layers are decoded from a worklist until nothing new comes up; a layer that
    was seen before at the same place is not decoded again, which ends cycles.
    The worklist holds what is left to decode of each layer down to the present
    one, so only these are in memory."""
    base = plain_spans(text)
    found = set(base)
    work = [_decoded_layers(_Layer(text, [0], [0], [len(text)], [1]))]
    seen = set()
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        key = (hashlib.blake2b(layer.text.encode("utf-8", "surrogatepass"), digest_size=16).digest(), layer.starts[0], layer.ends[-1])
        if key in seen:
            continue
        seen.add(key)
        for start, kind, end in plain_spans(layer.text):
            first, last = layer.original(start, end)
            found.add((first, kind, last))
        work.append(_decoded_layers(layer))
    return base, sorted(found)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every document: (doc_id, n_assign, n_access, n_hex, plain_spans, spans).

    The counts and plain_spans are of secrets that stand openly in the text.
    ``spans`` adds those inside URL-encoded, backslash-escaped, Base64 and
    compressed layers, nested in any order.  A secret in a Base64 run, which may
    be wrapped over lines, has the run's whole span.  Spans are ``kind:start:end`` in code points with the end
    exclusive, by start and then kind (assign, access, hex), joined by commas.

    Texts may be of any length, and compressed data may unpack to any size: it is scanned in
    pieces of 16 MB that overlap by 1 MB.

    Null and empty texts have no secrets.  Every row has its own result."""

    def written(spans):
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)

    def scan(columns):
        results = [all_spans(text or "") for text in columns["text"]]
        counts = {f"n_{name}": [sum(span[1] == kind for span in base) for base, _ in results] for kind, name in enumerate(KINDS)}
        yield {"doc_id": columns["doc_id"], **counts, "plain_spans": [written(base) for base, _ in results],
               "spans": [written(found) for _, found in results]}

    return map_columns(docs.select("doc_id", "text"), scan,
                       "doc_id long, n_assign long, n_access long, n_hex long, plain_spans string, spans string")
