"""Secret scan that unwraps nested encodings until nothing new appears.

A text is scanned for assigned credentials, cloud access keys and long hex
strings.  URL escapes, Unicode escapes, base64 and compressed base64 in it are
decoded into further layers, which are scanned and unwrapped in turn; a layer
seen before is not scanned again, so the work ends.  Every finding is mapped back
to the characters of the original text, at each place where its layer occurs.
"""

from __future__ import annotations

import binascii
import hashlib
import re
import zlib
from bisect import bisect_right
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex")

ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}")
ESCAPE_SIGN = re.compile(r"[%\\]")
HEX_DIGITS = frozenset("0123456789abcdefABCDEF")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}")
LINE = re.compile(r"[A-Za-z0-9+/_-]+")
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:[\x20\t]*+\r?\n[\x20\t]*+[A-Za-z0-9+/_-]++)++")
# No credential, open or escaped, is shorter than 12 characters or holds others than these.
READABLE = re.compile(rb"[\t\n\r\x20-\x7E]{12,}")
PACKED = re.compile(rb"\x1F\x8B\x08|\x78[\x01\x5E\x9C\xDA]")
# Unpacked data is scanned in pieces of this many bytes, each beginning with the end of the one before.
PIECE_BYTES, OVERLAP_BYTES = 8 * 1024 * 1024, 64 * 1024


def plain_secrets(text: str) -> list[tuple[int, int, str]]:
    """``(start, kind order, end)`` of what stands openly in ``text``, leftmost first and apart within a kind."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _unescaped(text: str):
    """``text`` without URL and Unicode escapes, those that only appear by decoding others included.

    Read from the end, each escape finds what follows it decoded already, so one pass
    is enough at any depth.  An escaped byte becomes the character of its number.
    """
    if not ESCAPE.search(text):
        return
    # What follows, last part first: a decoded character or None for the text itself, and its source range.
    parts, end = [], len(text)

    def following(count: int) -> list[tuple[str, int]]:
        """The next characters, each with the end of its source, taken off ``parts``."""
        taken = []
        while parts and len(taken) < count:
            char, a, b = parts.pop()
            if char is None and b - a > 1:
                parts.append((None, a + 1, b))
                b = a + 1
            taken.append((char or text[a], a, b))
        return taken

    for at in reversed([m.start() for m in ESCAPE_SIGN.finditer(text)]):
        if at + 1 < end:
            parts.append((None, at + 1, end))
        char, after, end = text[at], at + 1, at
        while char in "%\\":
            mark, digits = ("", 2) if char == "%" else ("u", 4)
            taken = following(len(mark) + digits)
            code = "".join(c for c, _, _ in taken)
            if len(code) < len(mark) + digits or not code.startswith(mark) or not HEX_DIGITS.issuperset(code[len(mark):]):
                parts += [(c, a, b) for c, a, b in reversed(taken)]
                break
            char, after = chr(int(code[len(mark):], 16)), taken[-1][2]
        parts.append((char, at, after))
    if end:
        parts.append((None, 0, end))
    parts.reverse()
    begins = [0, *accumulate(b - a if char is None else 1 for char, a, b in parts)]

    def source(i: int) -> tuple[int, int]:
        k = bisect_right(begins, i) - 1
        char, a, b = parts[k]
        return (a + i - begins[k], a + i - begins[k] + 1) if char is None else (a, b)

    yield ("".join(text[a:b] if char is None else char for char, a, b in parts),
           lambda a, b: (source(a)[0], source(b - 1)[1]))


def _unpacked(data: memoryview, left: list[int]):
    """What gzip members or a zlib stream at the start of ``data`` hold, in overlapping pieces.

    Ends quietly where the data is damaged or cut off; ``left`` then holds the number of bytes not read.
    """
    held = b""
    while PACKED.match(data):
        unpack = zlib.decompressobj(zlib.MAX_WBITS | 32)
        try:
            while not unpack.eof:
                got = unpack.decompress(data, PIECE_BYTES)
                data = unpack.unconsumed_tail
                if not got and not data:
                    break
                held += got
                if len(held) >= PIECE_BYTES:
                    yield held.decode("latin-1")
                    held = held[-OVERLAP_BYTES:]
        except zlib.error:
            break
        data = unpack.unused_data
        left[0] = len(data)
    if held:
        yield held.decode("latin-1")


def _base64(chars: str, place):
    """Layers anywhere in base64 ``chars``; ``place`` gives the source range of a range of them.

    What stands before the encoded part shifts it, so all four ways to group the characters are read.
    """
    chars = chars.replace("-", "+").replace("_", "/")
    for shift in range(4):
        body = chars[shift:len(chars) - ((len(chars) - shift) % 4 == 1)]
        data = binascii.a2b_base64(body + "=" * (-len(body) % 4))

        def source(a: int, b: int, shift=shift) -> tuple[int, int]:
            return place(shift + a * 4 // 3, shift + (b * 8 + 5) // 6)

        for m in READABLE.finditer(data):
            yield m[0].decode("ascii"), lambda a, b, at=m.start(), source=source: source(at + a, at + b)
        at = 0
        while m := PACKED.search(data, at):
            start, left = m.start(), [None]
            for piece in _unpacked(memoryview(data)[start:], left):
                # Where a stream ends is known only after its last piece, and asked for later still.
                yield piece, lambda a, b, start=start, left=left, n=len(data), source=source: source(
                    start, n - (left[0] or 0))
            at = start + 1 if left[0] is None else len(data) - left[0]


def _layers(layer: str):
    """What is encoded in ``layer``, each with a function from its ranges to those of ``layer``."""
    yield from _unescaped(layer)
    for m in BASE64.finditer(layer):
        yield from _base64(m[0], lambda a, b, at=m.start(): (at + a, at + b))
    for m in WRAPPED.finditer(layer):
        if m.end() - m.start() <= 16:
            continue
        lines = [line.span() for line in LINE.finditer(layer, *m.span())]
        ends = list(accumulate(b - a for a, b in lines))
        if ends[-1] < 16:
            continue

        def source(i: int, lines=lines, ends=ends) -> int:
            k = bisect_right(ends, i)
            return lines[k][1] - ends[k] + i

        yield from _base64("".join(layer[a:b] for a, b in lines),
                           lambda a, b, source=source: (source(a), source(b - 1) + 1))


def find_secrets(text: str | None) -> tuple[list, list]:
    """Open findings and those in decoded layers, each ``(start, kind, end)`` in characters of ``text``.

    A decoded finding is named after its kind with ``encoded-`` before it, and
    left out where an open finding already covers it.  A layer is scanned once, and
    its findings are mapped to every place where it occurs.
    """
    text = text or ""
    base = plain_secrets(text)
    name = lambda layer: hashlib.sha256(layer.encode("utf-8", "surrogatepass")).digest()
    # For each layer, the layers it was decoded from with the way to its source ranges there.
    outermost = name(text)
    places, found = {outermost: []}, []
    open_layers = [(outermost, _layers(text))]
    while open_layers:
        outer, layers = open_layers[-1]
        inner, source = next(layers, (None, None))
        if inner is None:
            open_layers.pop()
            continue
        own = name(inner)
        if own not in places:
            places[own] = []
            found += [(own, start, f"encoded-{KINDS[kind]}", end) for start, kind, end in plain_secrets(inner)]
            open_layers.append((own, _layers(inner)))
        places[own].append((outer, source))
    # Findings move outwards until none is new, which also ends where layers contain each other.
    seen = set(found)
    while found:
        layer, start, kind, end = found.pop()
        for outer, source in places[layer]:
            a, b = source(start, end)
            moved = (outer, a, kind, b)
            if moved not in seen:
                seen.add(moved)
                found.append(moved)
    starts, reach = [a for a, _, _ in base], [0, *accumulate((b for _, _, b in base), max)]
    hidden = {(a, kind, b) for layer, a, kind, b in seen
              if layer == outermost and reach[bisect_right(starts, a)] < b}
    return [(a, KINDS[k], b) for a, k, b in base], sorted(hidden)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Findings of every text, one row per input row; nothing is shuffled.

    ``n_assign``, ``n_access`` and ``n_hex`` count open findings; ``base_sha256``
    digests their ``kind:start:end`` list (code points, end exclusive, by start).
    ``spans`` lists those and the decoded ones.  Null and empty texts have none.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    written = lambda spans: ",".join(f"{k}:{a}:{b}" for a, k, b in spans)

    def row(text):
        base, hidden = find_secrets(text)
        kinds = [k for _, k, _ in base]
        # The base list is in kind order within a start; a stable sort keeps it.
        return (*(kinds.count(k) for k in KINDS), hashlib.sha256(written(base).encode()).hexdigest(),
                written(sorted(base + hidden, key=lambda s: s[0])))

    def scan(batches):
        for batch in batches:
            found = pd.DataFrame([row(t) for t in batch.iloc[:, 1]],
                                 columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])
            found.insert(0, id_col, batch.iloc[:, 0].array)
            yield found

    return docs.select(F.col(id_col), F.col(text_col)).mapInPandas(
        scan, f"`{id_col}` {id_type}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """``text`` with every finding, open or encoded, replaced by ``mark``; overlapping ones by a single mark."""
    if not text:
        return text
    base, hidden = find_secrets(text)
    out, at = [], 0
    for start, _, end in sorted(base + hidden):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with all secrets in ``text_col`` replaced; other columns and null texts stay."""
    clean = F.pandas_udf(lambda texts: texts.map(redact, na_action="ignore"), "string")
    return docs.withColumn(text_col, clean(F.col(text_col)))
