"""Tests for secret scanning and redaction. All credentials in this module are fake."""

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import zlib
from collections import Counter
from random import Random
from urllib.parse import quote

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflens.llm import secret_scan
from shelflens.llm.queries import scan_for_secrets
from shelflens.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.llm.conftest import documents, with_conflicting_columns
from tests.support.checks import assert_dataframe_rows, collect_rows

SECRET = b"password=made-up-value"
COMPRESSORS = [
    gzip.compress,
    zlib.compress,
    bz2.compress,
    lzma.compress,
    zstandard.compress,
]
ENCODERS = [
    base64.b64encode,
    base64.encodebytes,
    lambda data: base64.urlsafe_b64encode(data).rstrip(b"="),
    lambda data: quote(data, safe="").encode(),
    lambda data: b"".join(b"\\x%02x" % byte for byte in data),
]


def reference_plaintext_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_scan_for_secrets_reports_plaintext_matches(spark, sample_dir, sample_rows):
    expected = []
    for doc_id, text, _ in sample_rows:
        spans = reference_plaintext_spans(text)
        counts = Counter(span[0] for span in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                counts["assign"],
                counts["access"],
                counts["hex"],
                digest,
                serialized_spans,
                0,
            )
        )
    assert_dataframe_rows(scan_for_secrets(spark, sample_dir), None, expected)


TEXT_FRAGMENTS = "token|TOKEN|toKen|ſecret|api_key|=| : |'|\"|AKIA|ABCDEFGH|0123456789ab|😀| |\n|%|%3D|\\u0041|&amp;|\0|%c3|%a9"


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS.split("|")), max_size=25).map("".join))
def test_decoding_preserves_plaintext_spans_and_stays_in_bounds(text):
    spans = find_secrets(text)
    assert [span[:3] for span in spans if not span[3]] == reference_plaintext_spans(
        text
    )
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([bytes, *COMPRESSORS]), st.sampled_from(ENCODERS)),
        min_size=1,
        max_size=4,
    )
)
def test_detects_secret_in_nested_encodings(layers):
    payload = SECRET
    for compress, encode in layers:
        payload = encode(compress(payload))
    spans = [
        span
        for span in find_secrets(f"é😀 {payload.decode()} end")
        if span[0] == "assign"
    ]
    assert spans and all(
        3 <= start < end <= 3 + len(payload) for _, start, end, _ in spans
    )


@pytest.mark.parametrize(
    ("before", "hidden", "after", "route"),
    [
        ("caf%C3%A9 ?", "token%3Dabc%64ef", "&next=1", "url"),
        ("x ", "token%253Dabcdef", " y", "url>url"),
        ("é ", "pass​word ＝ &quot;abcde\\u0066", "&quot;", "unicode"),
        ("example.com/" + "LCAs" * 5, "dG9rZW49YWJjZGVm", "LCAs" * 5, "base64"),
        (
            "",
            base64.b64encode("token=abcdef".encode("utf-16-le")).decode(),
            "",
            "base64>unicode",
        ),
        (
            "data ",
            base64.b64encode(gzip.compress(SECRET + b"xyz", mtime=0)).decode(),
            " .",
            "base64>gzip",
        ),
    ],
)
def test_spans_map_to_exact_offsets_of_encoded_secret(before, hidden, after, route):
    assert ("assign", len(before), len(before + hidden), route) in find_secrets(
        before + hidden + after
    )


def test_detects_secret_in_truncated_archive():
    compressed = gzip.compress(SECRET + b" " + bytes(range(256)) * 2)
    assert [
        span[0] for span in find_secrets(base64.b64encode(compressed[:-60]).decode())
    ] == ["assign"]


def test_reports_decompression_bomb_as_opaque():
    bomb = base64.b64encode(gzip.compress(b" " * 10**7)).decode()
    assert find_secrets(bomb, spare_chars=1000) == [
        ("opaque", 0, len(bomb), "base64>gzip")
    ]


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    monkeypatch.setattr(
        secret_scan,
        "unwrap",
        lambda layer, _: [layer._replace(text=layer.text[::-1], route=("x",))],
    )
    assert find_secrets("fedcba=nekot") == [("assign", 0, 12, "x")]


def test_edge_case_rows_have_no_findings_and_are_not_redacted(table):
    rows, docs_df = table
    assert_dataframe_rows(
        scan_secrets(docs_df), None, [(doc_id, []) for doc_id, *_ in rows]
    )
    assert_dataframe_rows(redact_secrets(docs_df), None, collect_rows(docs_df))


def test_redaction_removes_all_secrets(spark):
    text = f"😀 token = '{'ab12' * 8}' and AKIA{'X' * 16}, {base64.b64encode(SECRET).decode()}"
    docs_df = with_conflicting_columns(documents(spark, [(1, text)]))
    redacted_df = redact_secrets(docs_df)
    expected_text = "😀 [REDACTED]' and [REDACTED], [REDACTED]"
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_rows(redacted_df.select("text", "n_chars")) == [
        (expected_text, len(expected_text))
    ]
    assert not find_secrets(expected_text)


def test_embedded_binary_file_is_not_flagged():
    assert not find_secrets(
        base64.b64encode(Random(0).randbytes(300_000)).decode(), spare_chars=0
    )


def test_detects_form_urlencoded_secret():
    assert find_secrets("q=password+%3D++%22made-up%22&x=1") == [
        ("assign", 2, 26, "form>url")
    ]


def test_detects_secret_in_raw_deflate_stream():
    payload = base64.b64encode(
        zlib.compress(b"token=made-up-for-a-test", wbits=-15)
    ).decode()
    assert find_secrets(f"see {payload} here") == [
        ("assign", 4, 4 + len(payload), "base64>deflate")
    ]


def test_deeply_nested_escapes_in_long_text_flag_only_the_secret():
    filler, secret = "plain words " * 20_000, f"token&{'amp;' * 60}#61; made-up"
    ((kind, start, end, decode_path),) = find_secrets(
        f"{filler}{secret} {filler}", spare_chars=0
    )
    assert (kind, start, end, decode_path.count(">")) == (
        "assign",
        len(filler),
        len(filler) + len(secret),
        60,
    )


def test_detects_escaped_secret_across_chunk_boundaries():
    for offset in range(2020, 2070):
        text = f"{'.' * offset} the old secret  %253D  madeup words go on"
        assert [span[:3] for span in find_secrets(text)] == [
            ("assign", offset + 9, offset + 30)
        ]
