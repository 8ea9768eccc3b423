"""Detect and redact credentials, including those inside nested encodings.

Each text is searched breadth-first. Every layer is scanned, and any URL escapes, Unicode obfuscation, base64 or
compressed data in it are decoded into new layers until none remain. Visited layers are skipped to prevent
cycles. Findings are mapped back to spans of the original text.
"""

import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.llm.secret_layers import Layer, unwrap
from shelflens.llm.text import text_or_empty

# Secret kind -> (pattern, minimum length of the last capture group, or of the whole match if there are no groups).
SECRET_KINDS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 20),
    "hex": (r"[0-9a-f]{24,}", 24),
}
# Kind reported for a span that exceeds the decode budget and so cannot be verified as free of secrets.
OPAQUE = "opaque"

_PATTERNS = {
    kind: (re.compile(pattern), min_length)
    for kind, (pattern, min_length) in SECRET_KINDS.items()
}
_KIND_ORDER = {kind: index for index, kind in enumerate([*SECRET_KINDS, OPAQUE])}
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "route": pa.string()}
)
_DECODE_BUDGET_PER_CHAR = 32


def scan_secrets(docs_df: DataFrame, spare_chars: int = 2**24) -> DataFrame:
    """Return `doc_id` and the detected `spans` (`kind`, `start`, `end`, `route`) for each row of `docs_df`.

    Spans use code point offsets, end exclusive, and are sorted by start and kind. `route` is the decoder chain, such
    as ``url>base64``, and is empty for plaintext secrets. Each text has a decode budget of 32 times its length plus
    `spare_chars`. Content that exceeds it, such as a decompression bomb, is reported as a span of kind ``opaque``.

    Null and empty texts have no spans. Null and duplicate ids pass through, extra columns are ignored, and empty
    input returns no rows.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, route: string>>")
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(text.as_py(), spare_chars) for text in texts],
            pa.list_(_SPAN_TYPE),
        )

    return docs_df.select("doc_id", scan_batch(text_or_empty()).alias("spans"))


def redact_secrets(
    docs_df: DataFrame, placeholder: str = "[REDACTED]", spare_chars: int = 2**24
) -> DataFrame:
    """Replace every span that `scan_secrets` detects with `placeholder`, merging overlapping spans.

    No rows are dropped. Clean texts, null texts and all other columns are unchanged, except that `n_chars`, if
    present, is recomputed for redacted texts.
    """

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_redact_text(text.as_py(), placeholder, spare_chars) for text in texts],
            pa.string(),
        )

    redacted_df = docs_df.select(
        F.struct("*").alias("row"), redact_batch(text_or_empty()).alias("changed")
    )
    row: Column = F.col("row").withField("text", F.coalesce("changed", "row.text"))
    if "n_chars" in docs_df.columns:
        row = row.withField("n_chars", F.coalesce(F.length("changed"), "row.n_chars"))
    return redacted_df.select(row.alias("row")).select("row.*")


def find_secrets(
    text: str, spare_chars: int = 2**24
) -> list[tuple[str, int, int, str]]:
    """Return the kind, start, end and shortest decoder chain of each secret in `text`."""
    findings: dict[tuple[str, int, int], tuple[str, ...]] = {}
    budget = _DECODE_BUDGET_PER_CHAR * len(text) + spare_chars
    queue = deque([Layer.original(text)])
    visited = {(text, 0, len(text))}
    while queue:
        layer = queue.popleft()
        for kind, start, end in _find_matches(layer.text):
            findings.setdefault((kind, *layer.origin(start, end)), layer.route)
        for decoded in unwrap(layer, budget):
            source_span = decoded.origin(0, len(decoded.text))
            if (decoded.text, *source_span) in visited:
                continue
            if len(decoded.text) > budget:
                findings.setdefault((OPAQUE, *source_span), decoded.route)
                continue
            budget -= len(decoded.text)
            visited.add((decoded.text, *source_span))
            queue.append(decoded)
    spans = [(*span, ">".join(route)) for span, route in findings.items()]
    return sorted(spans, key=lambda span: (span[1], _KIND_ORDER[span[0]], span[2]))


def _find_matches(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, min_length) in _PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[pattern.groups]) >= min_length:
                yield kind, *match.span()


def _redact_text(text: str, placeholder: str, spare_chars: int) -> str | None:
    """Return the redacted text, or None if it contains no secrets."""
    segments, cursor = [], 0
    for _, start, end, _ in find_secrets(text, spare_chars):
        if start >= cursor:
            segments += text[cursor:start], placeholder
        cursor = max(cursor, end)
    return "".join(segments) + text[cursor:] if segments else None
