"""Decode one encoding layer of a text while tracking each character's offsets in the original."""

import binascii
import bz2
import html
import lzma
import re
import string
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import zstandard

_URL_ESCAPE = re.compile(r"%(?:[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4})")
# Form encoding represents a space as a plus, which matters around the colon or equals sign of an assignment.
_FORM_SPACES = re.compile(r"\+(?<!\+\+)\+*+(?=%3[ADad])|\+(?<=%3[ADad]\+)\+*")
_BACKSLASH_ESCAPE = r"\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|u\{[0-9A-Fa-f]{1,5}\}|U000[0-9A-Fa-f]{5}|[\\\"'/nrt])"
_CHARACTER_REFERENCE = r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});"
# NUL (as in UTF-16), the soft hyphen, zero-width characters and the byte order mark; then full-width ASCII.
_INVISIBLE = "\x00\u00ad\u200b\u200c\u200d\u2060\ufeff"
_FULL_WIDTH = "\uff01-\uff5e"
_UNICODE_OBFUSCATION = re.compile(
    f"{_BACKSLASH_ESCAPE}|{_CHARACTER_REFERENCE}|[{_INVISIBLE}{_FULL_WIDTH}]"
)
_OBFUSCATION_START = re.compile(rf"[\\&{_INVISIBLE}{_FULL_WIDTH}]")

# The space between two plain words is a safe split point: no secret or escape spans it at any decoding depth.
_PASSAGE_BOUNDARY = re.compile(r" [^\W\d_]++ (?=[^\W\d_]++ )")
_PASSAGE_CHARS = 2048

# The shortest secret has 12 characters, or 16 in base64. Accept standard and URL-safe alphabets and wrapped lines.
_BASE64_RUN = re.compile(
    r"[A-Za-z0-9+/_-]{16,}+(?:(?<=[A-Za-z0-9+/_-]{16})\r?\n[A-Za-z0-9+/_-]++)*={0,2}"
)
_STANDARD_ALPHABET = bytes.maketrans(b"-_", b"+/")
_READABLE = re.compile(rb"(?:[\t\n\r -~]\x00?|[\xc2\xe2\xef][\x80-\xbf]{1,2}){12}")

# Magic bytes for each compression format.
_MAGIC = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<bzip2>BZh[1-9]1AY)|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
    rb"|(?P<zlib>\x78[\x01\x5e\x9c\xda])"
)
_PRINTABLE = string.printable.encode()
_BINARY = re.compile("[\udc80-\udcff]")
_TEXT_RUN = re.compile("[^\udc80-\udcff\x01-\x08\x0e-\x1f]{12,}")
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(16 + zlib.MAX_WBITS),
    "bzip2": lambda: bz2.BZ2Decompressor(),
    "xz": lambda: lzma.LZMADecompressor(),
    "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
    "zlib": lambda: zlib.decompressobj(),
}
# Feed decompressors small chunks so that no format can expand a single chunk beyond tens of megabytes.
_FEED_BYTES = 32


class Layer(NamedTuple):
    """Decoded text, the decoder chain that produced it, and each character's span in the original text.

    Invalid UTF-8 bytes are stored in `text` as lone surrogates so that a later decoder can recover them.
    """

    text: str
    route: tuple[str, ...]
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def original(cls, text: str) -> "Layer":
        offsets = np.arange(len(text) + 1, dtype=np.int32)
        return cls(text, (), offsets[:-1], offsets[1:])

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Map a span in this layer back to its span in the original text."""
        return int(self.starts[start]), int(self.ends[end - 1])

    def part(self, start: int, end: int) -> "Layer":
        return Layer(
            self.text[start:end],
            self.route,
            self.starts[start:end],
            self.ends[start:end],
        )


def unwrap(layer: Layer, max_bytes: int) -> Iterator[Layer]:
    """Yield every layer reachable from `layer` in one decoding step. Decompression stops soon after `max_bytes`."""
    if layer.route and _BINARY.search(layer.text):
        # Escape sequences in binary data are false positives, so only the text runs are decoded further.
        yield from _decompress_streams(layer, max_bytes)
        yield from (
            layer.part(*text_run.span()) for text_run in _TEXT_RUN.finditer(layer.text)
        )
        return
    if _URL_ESCAPE.search(layer.text):
        for passage in _split_passages(layer):
            yield from _decode_escapes(passage, "url", _URL_ESCAPE, _decode_url_escape)
            yield from _decode_escapes(passage, "form", _FORM_SPACES, lambda _: " ")
    if _OBFUSCATION_START.search(layer.text):
        for passage in _split_passages(layer):
            yield from _decode_escapes(
                passage, "unicode", _UNICODE_OBFUSCATION, _deobfuscate
            )
    for match in _BASE64_RUN.finditer(layer.text):
        yield from _decode_base64_payloads(layer, match, max_bytes)


def _split_passages(layer: Layer) -> Iterator[Layer]:
    """Split a layer into independently decodable passages to avoid copying a long text for a single escape."""
    start = 0
    while boundary := _PASSAGE_BOUNDARY.search(layer.text, start + _PASSAGE_CHARS):
        yield layer.part(start, boundary.end())
        start = boundary.end()
    yield layer.part(start, len(layer.text))


def _decode_url_escape(escape: str) -> str:
    return (
        _decode_code_point(escape[2:])
        if escape[1] == "u"
        else _as_text(bytes.fromhex(escape[1:]))
    )


def _deobfuscate(found: str) -> str:
    if found[0] == "&":
        return html.unescape(found)
    if found[0] != "\\":
        return "" if found in _INVISIBLE else chr(ord(found) - 0xFEE0)
    if found[1] == "x":
        return _as_text(bytes.fromhex(found[2:]))
    return (
        _decode_code_point(found[2:].strip("{}"))
        if found[2:]
        else {"n": "\n", "r": "\r", "t": "\t"}.get(found[1], found[1])
    )


def _decode_code_point(hex_digits: str) -> str:
    code_point = int(hex_digits, 16)
    return "\ufffd" if 0xD800 <= code_point <= 0xDFFF else chr(code_point)


def _decode_escapes(
    layer: Layer, encoding: str, pattern: re.Pattern, decode: Callable[[str], str]
) -> Iterator[Layer]:
    """Decode matches of `pattern` within their surrounding text so that partially escaped secrets are detected."""
    segments, cursor = [], 0
    keep_mask = np.ones(len(layer.text), bool)
    ends = layer.ends.copy()
    for escape in pattern.finditer(layer.text):
        (start, end), decoded = escape.span(), decode(escape[0])
        if decoded != escape[0]:
            segments += layer.text[cursor:start], decoded
            keep_mask[start + len(decoded) : end], ends[start:end], cursor = (
                False,
                ends[end - 1],
                end,
            )
    if segments and (text := "".join(segments) + layer.text[cursor:]):
        widths = _byte_widths(text)
        starts = layer.starts[keep_mask].repeat(widths)
        ends = ends[keep_mask].repeat(widths)
        yield _layer_from_bytes(_as_bytes(text), (*layer.route, encoding), starts, ends)


def _decode_base64_payloads(
    layer: Layer, match: re.Match, max_bytes: int
) -> Iterator[Layer]:
    """Yield text or compressed base64 payloads, trying every alignment as `match` may start with a path or name."""
    encoded = match[0].encode().translate(_STANDARD_ALPHABET, b"\r\n=")
    for alignment in range(min(4, len(encoded) - 15)):
        end = len(encoded) - ((len(encoded) - alignment) % 4 == 1)
        payload = binascii.a2b_base64(encoded[alignment:end] + b"==")
        if _READABLE.search(payload) or _MAGIC.search(payload):
            char_codes = np.frombuffer(match[0].encode(), np.uint8)
            positions = (match.start() + np.flatnonzero(char_codes > ord("\r")))[
                alignment:
            ]
            group_starts = np.arange(len(payload)) // 3 * 4
            first = positions[group_starts]
            last = positions[np.minimum(group_starts + 3, len(positions) - 1)]
            yield _layer_from_bytes(
                payload, (*layer.route, "base64"), layer.starts[first], layer.ends[last]
            )
        if not alignment and (content := _inflate_raw(payload, max_bytes)):
            yield _layer_from_stream(
                content,
                (*layer.route, "base64", "deflate"),
                layer.origin(*match.span()),
            )


def _inflate_raw(payload: bytes, max_bytes: int) -> bytes:
    """Decompress raw deflate. It has no header, so accept it only if it ends with `payload`, within `max_bytes`."""
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    try:
        content = decompressor.decompress(payload, max_bytes + 1)
    except zlib.error:
        return b""
    return content if decompressor.eof and not decompressor.unused_data else b""


def _decompress_streams(layer: Layer, max_bytes: int) -> Iterator[Layer]:
    """Yield the content of each compressed stream, mapping every character to the span of the whole stream.

    A corrupt stream is read as far as possible and assumed to end where plain text resumes.
    """
    data, cursor = _as_bytes(layer.text), 0
    byte_to_char = np.arange(len(layer.text), dtype=np.int32).repeat(
        _byte_widths(layer.text)
    )
    while magic := _MAGIC.search(data, cursor):
        decompressor = _DECOMPRESSORS[magic.lastgroup]()
        content = bytearray()
        end = magic.start()
        try:
            while (
                end < len(data) and not decompressor.eof and len(content) <= max_bytes
            ):
                content += decompressor.decompress(data[end : end + _FEED_BYTES])
                end = min(end + _FEED_BYTES, len(data))
        except (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError):
            pass
        if decompressor.eof:
            cursor = end = end - len(decompressor.unused_data)
        elif len(content) > max_bytes:
            cursor = end = len(data)
        else:
            cursor = magic.end()
            end = magic.end() + len(data[magic.end() : end].rstrip(_PRINTABLE))
        if content:
            span = layer.origin(byte_to_char[magic.start()], byte_to_char[end - 1] + 1)
            yield _layer_from_stream(content, (*layer.route, magic.lastgroup), span)


def _layer_from_stream(
    content: bytes, route: tuple[str, ...], span: tuple[int, int]
) -> Layer:
    """Build a layer from decompressed `content`, mapping every character to `span`."""
    text = _as_text(content)
    return Layer(
        text, route, *(np.broadcast_to(np.int32(offset), len(text)) for offset in span)
    )


def _layer_from_bytes(
    data: bytes, route: tuple[str, ...], starts: np.ndarray, ends: np.ndarray
) -> Layer:
    """Build a layer from `data`, where `starts` and `ends` hold each byte's span in the original text."""
    text = _as_text(data)
    if len(text) == len(data):
        return Layer(text, route, starts, ends)
    byte_offsets = np.append(0, _byte_widths(text).cumsum(dtype=np.int32))
    return Layer(text, route, starts[byte_offsets[:-1]], ends[byte_offsets[1:] - 1])


def _byte_widths(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    widths = (
        np.ones(len(code_points), np.uint8)
        + (code_points >= 0x80)
        + (code_points >= 0x800)
        + (code_points >= 0x10000)
    )
    return np.where(code_points >> 8 == 0xDC, np.uint8(1), widths)


def _as_text(data: bytes) -> str:
    return data.decode(errors="surrogateescape")


def _as_bytes(text: str) -> bytes:
    return text.encode(errors="surrogateescape")
