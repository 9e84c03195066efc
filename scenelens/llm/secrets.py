"""Find credentials in texts, also where encodings hide them.

Every text is searched for assigned passwords and tokens, cloud access keys and
long hexadecimal keys. Parts that are URL-escaped, Unicode-escaped, base64 or
compressed are then unwrapped into new layers, which are searched and unwrapped
in turn until nothing is left. What is found in a layer is mapped back to the
characters of the text that it came from.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import html
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelens.llm.tables import read_documents
from scenelens.session import ship_package

# Forms of secrets, and how long the match (of `assign`: its value) must be.
PATTERNS = {
    "assign": (r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""", 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 18),
    "hex": (r"[0-9a-f]{16,}", 16),
}
KINDS = [*PATTERNS, "unread"]
_COMPILED = [(order, re.compile(pattern), least) for order, (pattern, least) in enumerate(PATTERNS.values())]
_KEYWORDS = re.compile(r"(?ai)passw|secret|token|api_?key")

# Escapes. One whose own first sign is escaped again, any number of times, is undone in one step.
_PERCENT = r"%(?:25)*[0-9A-Fa-f]{2}"
_BACKSLASH = r"\\(?:u005[Cc]|x5[Cc])*(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2})"
_ENTITY = r"&(?:amp;|#38;|#x26;)*(?:#[0-9]{1,7}|#x[0-9A-Fa-f]{1,6}|quot|apos|lt|gt|amp);"
ESCAPES = re.compile(f"(?:{_PERCENT})+|{_BACKSLASH}|{_ENTITY}")
_B = "[A-Za-z0-9+/_-]"
# One run of signs, or lines of the usual 64 or 76 signs with a shorter last one.
BASE64 = re.compile(f"(?<!{_B})(?:(?:{_B}{{64}}\r?\n|{_B}{{76}}\r?\n)+{_B}*|{_B}{{16,}})={{0,2}}")
_UNPRINTED = re.compile(r"[\x00-\x08\x0e-\x1f\x7f-\x9f�]")

# Characters that the layers of one text may hold together, so that no text fills a task's memory.
MOST_UNWRAPPED = 64 << 20

SPANS = "array<struct<start: int, end: int, kind: string, through: string>>"


@dataclass
class Layer:
    """A text unwrapped from part of another one.

    Piece i starts at `at[i]` of the layer and comes from `begin[i]` to `end[i]`
    of the parent. Plain pieces were copied character by character.
    """

    text: str
    through: str = ""
    parent: Layer | None = None
    at: tuple | list = (0,)
    begin: tuple | list = (0,)
    end: tuple | list = (0,)
    plain: tuple | list = (True,)

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The place in the outermost text that characters `start` to `end` come from."""
        layer = self
        while layer.parent is not None:
            first, last = bisect_right(layer.at, start) - 1, bisect_right(layer.at, end - 1) - 1
            start = layer.begin[first] + (start - layer.at[first] if layer.plain[first] else 0)
            end = layer.begin[last] + end - layer.at[last] if layer.plain[last] else layer.end[last]
            layer = layer.parent
        return start, end

    def copied(self, start: int, end: int) -> bool:
        """True if the parent holds these characters as they are."""
        piece = bisect_right(self.at, start) - 1
        return self.parent is not None and self.plain[piece] and bisect_right(self.at, end - 1) - 1 == piece

    def repeats(self) -> bool:
        """True if the text was unwrapped from itself, as some archives can be."""
        layer = self.parent
        while layer is not None and layer.text != self.text:
            layer = layer.parent
        return layer is not None


def matches(text: str) -> Iterator[tuple[int, int, int]]:
    """Secrets that a text shows openly: number of the kind, start and end."""
    for order, pattern, least in _COMPILED:
        if order == 0 and not _KEYWORDS.search(text):
            continue
        for match in pattern.finditer(text):
            if order or len(match[1]) >= least:
                yield order, match.start(), match.end()


def expanded(data: bytes, most: int) -> tuple[bytes | None, str]:
    """Compressed data unpacked, and its format; null if that takes over `most` bytes."""
    formats = {
        b"\x1f\x8b": ("gzip", lambda: zlib.decompressobj(31)),
        b"BZh": ("bzip2", bz2.BZ2Decompressor),
        b"\xfd7zXZ\x00": ("xz", lambda: lzma.LZMADecompressor(memlimit=256 << 20)),
        **{start: ("zlib", zlib.decompressobj) for start in (b"x\x01", b"x\x5e", b"x\x9c", b"x\xda")},
    }
    for start, (name, decompressor) in formats.items():
        if data.startswith(start):
            try:
                out = decompressor().decompress(data, most + 1)
                return (out if len(out) <= most else None), name
            except (zlib.error, OSError, EOFError, lzma.LZMAError, ValueError):
                return data, ""
    return data, ""


def readable(data: bytes, most: int) -> tuple[str | None, str]:
    """Text held by decoded bytes, compressed or not, and the formats taken off.

    The text is empty if there is none, and null if it would take over `most` bytes.
    """
    through, seen = "", set()
    while data not in seen:
        seen.add(data)
        out, name = expanded(data, most)
        through += f">{name}" if name else ""
        if out is None:
            return None, through
        data = out
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return "", through
    return ("" if _UNPRINTED.search(text) else text), through


def _unescaped(escape: str) -> str:
    if escape[0] == "%":
        return bytes.fromhex("".join(part[-2:] for part in re.findall(_PERCENT, escape))).decode("utf-8", "replace")
    if escape[0] == "\\":
        return chr(int(re.search(r"(?:u(.{4})|x(.{2}))$", escape)[0][1:], 16))
    return html.unescape("&" + re.search(r"[^&;]+;$", escape)[0])


def unwrapped(layer: Layer, most: int) -> Iterator[Layer | tuple[int, int]]:
    """The layers directly below a layer; the place of a part instead if it takes over `most` characters."""
    text, steps = layer.text, f"{layer.through}>" if layer.through else ""
    pieces, at, done = [], 0, 0
    out = []
    for match in ESCAPES.finditer(text) if "%" in text or "\\" in text or "&" in text else ():
        if match.start() > done:
            pieces.append((at, done, match.start(), True))
            out.append(text[done : match.start()])
            at += match.start() - done
        # Signs of their own have their own place; those of several escaped bytes share one.
        escapes = re.finditer(_PERCENT, match[0]) if match[0][0] == "%" else ()
        parts = [(x.start(), x.end(), _unescaped(x[0])) for x in escapes]
        if not parts or any(not part.isascii() for _, _, part in parts):
            parts = [(0, len(match[0]), _unescaped(match[0]))]
            if match[0][0] == "%":
                data = bytes.fromhex("".join(part[-2:] for part in re.findall(_PERCENT, match[0])))
                packed, through = readable(data, most)
                if through and packed:
                    yield Layer(packed, f"{steps}url{through}", layer, (0,), (match.start(),), (match.end(),), (False,))
                elif packed is None:
                    yield match.span()
        for start, end, part in parts:
            pieces.append((at, match.start() + start, match.start() + end, False))
            out.append(part)
            at += len(part)
        done = match.end()
    if pieces:
        pieces.append((at, done, len(text), True))
        yield Layer("".join([*out, text[done:]]), f"{steps}escapes", layer, *map(list, zip(*pieces, strict=True)))
    for match in BASE64.finditer(text):
        # What the parent layer holds as it is has been unwrapped from there.
        if layer.through.endswith("escapes") and layer.copied(*match.span()):
            continue
        signs = re.sub(r"[\r\n=]", "", match[0]).translate({45: "+", 95: "/"})
        try:
            data = base64.b64decode(signs + "=" * (-len(signs) % 4))
        except binascii.Error:
            continue
        inner, through = readable(data, most)
        if inner is None:
            yield match.span()
        elif inner:
            yield Layer(inner, f"{steps}base64{through}", layer, (0,), (match.start(),), (match.end(),), (False,))


def find_secrets(text: str | None, most: int = MOST_UNWRAPPED) -> list[tuple[int, int, int, str]]:
    """Start, number of the kind, end and unwrapped encodings of every secret, sorted.

    A secret shown openly has no encodings. Parts whose layers would take over
    `most` characters together are reported as `unread`, since they may hide
    anything. Null and empty texts have no secrets.
    """
    found: dict[tuple[int, int, int], str] = {}
    waiting = [Layer(text or "")]
    while waiting:
        layer = waiting.pop()
        for order, start, end in matches(layer.text):
            start, end = layer.origin(start, end)
            found.setdefault((start, order, end), layer.through)
        for inner in unwrapped(layer, most):
            if isinstance(inner, tuple) or len(inner.text) > most:
                start, end = layer.origin(*(inner if isinstance(inner, tuple) else (inner.begin[0], inner.end[-1])))
                found.setdefault((start, len(PATTERNS), end), "unread")
            elif inner.text and not inner.repeats():
                most -= len(inner.text)
                waiting.append(inner)
    return [(*place, through) for place, through in sorted(found.items())]


def secret_spans(text: Column) -> Column:
    """Places of all secrets in a text column: start, end (code points, end exclusive), kind, through.

    Sorted by start, then kind in the order of `KINDS`. `through` names the
    encodings that were unwrapped and is empty for secrets shown openly.
    """
    ship_package()

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [
                [{"start": a, "end": b, "kind": KINDS[order], "through": through} for a, order, b, through in find_secrets(text)]
                for text in texts
            ],
            dtype=object,
        )

    return spans(text)


def without_secrets(text: Column) -> Column:
    """A text column with every secret, encoded ones included, replaced by `[secret]`; null stays null."""
    ship_package()

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([None if text is None else masked(text) for text in texts], dtype=object)

    return clean(text)


def masked(text: str) -> str:
    """A text with its secrets replaced; secrets that overlap are replaced together."""
    out, done = [], 0
    for start, _, end, _ in find_secrets(text):
        if start >= done:
            out += [text[done:start], "[secret]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document.

    The counts and `base_sha256` cover secrets shown openly, `spans` also the
    encoded ones, and `n_encoded` counts those that only unwrapping shows.
    """
    found = read_documents(spark, data_dir).select("doc_id", secret_spans(F.col("text")).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    shown = F.filter("found", lambda s: s["through"] == "")
    count = lambda kind: F.size(F.filter("found", lambda s: (s["through"] == "") & (s["kind"] == kind))).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(listed(shown), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        (F.size("found") - F.size(shown)).cast("long").alias("n_encoded"),
    )
