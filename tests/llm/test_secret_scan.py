"""Tests for secret detection and redaction. All credentials are fake."""

import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright import ConfigError
from tablewright.llm import jobs
from tablewright.llm.automaton import Automaton
from tablewright.llm.secret_scan import (
    RULES,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tablewright.sources.tables import read_table
from tests.llm.support import TEXTS_SCHEMA, edge_case_documents
from tests.support import as_multiset, data_dir, final_plan

FRAGMENTS = [
    *" =:\"'é😀\n.@/x",
    *[
        "token",
        "PassWord",
        "passwd",
        "api_key",
        "apikey",
        "secret",
        "ſecret",
        "token=",
        "AKIA",
    ],
    *[
        "0123456789ab",
        "ABCDEFGH",
        "ghp_",
        "eyJab",
        ".eyJ",
        "Bearer ",
        "://u:",
        "PRIVATE KEY-----",
    ],
]


def reference_spans(text):
    spans = []
    for rule_index, rule in enumerate(RULES):
        flags = re.ASCII | (re.IGNORECASE if rule.ignore_case else 0)
        for match in re.finditer(
            f"(?:{rule.before})(?P<secret>{rule.secret})", text or "", flags
        ):
            if len(match["secret"]) >= rule.min_length:
                start = (
                    match.start() if rule.kind == "assign" else match.start("secret")
                )
                spans.append((start, rule_index, match.end("secret"), rule.kind))
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


@pytest.fixture(scope="module")
def scan():
    scanner = SecretScanner(RULES)
    return lambda texts: [
        [tuple(span.values()) for span in spans]
        for spans in scanner.spans(pa.array(texts)).to_pylist()
    ]


@pytest.mark.parametrize(
    "pattern",
    [
        rb"(a|b)*abb",
        rb"a{2,3}b?|c",
        rb"(ab|a){2,}",
        rb"[^a]c{,2}",
        rb"(|a)\x62{0}.",
        rb"",
    ],
)
def test_automaton_accepts_same_strings_as_regex(pattern):
    compiled = re.compile(pattern)
    forward = Automaton.of([compiled])
    backward = Automaton.of([compiled], backward=True)
    texts = [
        bytes(text)
        for size in range(6)
        for text in itertools.product(b"abc", repeat=size)
    ]
    for text in texts:
        assert (len(text) in forward.match_ends(text, 0)) == bool(
            compiled.fullmatch(text)
        )
        assert (len(text) in backward.match_ends(text[::-1], 0)) == bool(
            compiled.fullmatch(text)
        )


def test_equivalent_states_are_merged():
    assert (
        len(Automaton.of([re.compile(rb"(a|b)*abb|aabb")], anywhere=True).accepts) == 4
    )


def test_scan_is_correct_when_lane_states_never_converge():
    automaton = Automaton.of([re.compile(rb"x(aaa)+")], anywhere=True)
    states = automaton.scan(np.frombuffer(b"x" + b"a" * 3000, np.uint8))
    assert np.flatnonzero(automaton.accepts[states]).tolist() == list(range(3, 3001, 3))


@pytest.mark.parametrize("pattern", [rb"^a", rb"a(?=b)", rb"(a)\1", rb"\ba", rb"a+?"])
def test_automaton_rejects_unsupported_regex_features(pattern):
    with pytest.raises(ConfigError, match="cannot express"):
        Automaton.of([re.compile(pattern)])


@settings(max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), min_size=25).map("".join), min_size=1)
)
def test_single_pass_scan_matches_per_rule_regexes(scan, texts):
    assert scan(texts) == [reference_spans(text) for text in texts]


def test_edge_case_matches(scan):
    texts = [
        "token: token: abcdefgh",
        "token=token=abcdefgh",
        "é token = '" + "0f" * 50_000,
        "AKIA" * 6,
        "password=abc",
        "defghi",
        "db at postgres://app:made-up@localhost/x",
    ]
    assert scan(texts) == [reference_spans(text) for text in texts]
    assert [len(spans) for spans in scan(texts)] == [0, 1, 2, 1, 0, 0, 1]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(frame):
    clean_rows = [(2, "a token"), (3, None)]
    docs_df = frame(
        TEXTS_SCHEMA, (1, f"é token = '{'ab' * 16}' and AKIA{'X' * 16}."), *clean_rows
    )
    redacted_df = redact_secrets(docs_df)
    assert as_multiset(redacted_df) == as_multiset(
        [(1, "é token = '[SECRET]' and [SECRET]."), *clean_rows]
    )
    assert find_secrets(redacted_df).filter("size(secrets) > 0").isEmpty()


def test_length_is_recomputed_only_for_redacted_rows(frame):
    docs_df = frame(
        "text string, size bigint", ("token=abcdefghij", 16), ("plain", None), (None, 3)
    )
    redacted_df = redact_secrets(docs_df, length_column="size")
    assert as_multiset(redacted_df) == as_multiset(
        [("token=[SECRET]", 14), ("plain", None), (None, 3)]
    )


def test_edge_case_documents(odd_docs):
    assert [row.secrets for row in find_secrets(odd_docs).collect()] == [[]] * len(
        edge_case_documents()
    )
    redacted_df = redact_secrets(odd_docs)
    assert redacted_df.collect() == odd_docs.collect() and "Exchange" not in final_plan(
        redacted_df
    )


def test_empty_input(frame):
    assert find_secrets(frame(TEXTS_SCHEMA)).collect() == []


def test_assignment_span_starts_at_key_name(spark, frame, tmp_path):
    docs_df = frame(TEXTS_SCHEMA, (1, f"é😀 API_KEY = '{'ab' * 12}' password=short"))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:3:38,hex:14:38"
    expected = (1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert as_multiset(jobs.secrets_found(spark, str(tmp_path))) == as_multiset(
        [expected]
    )


def test_secrets_report_matches_reference(spark):
    input_dir = data_dir("sf0.01")
    expected = []
    base_kinds = ("assign", "access", "hex")
    for doc in read_table(spark, input_dir, "documents").collect():
        spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(doc.text)
        ]
        counts = [sum(span.startswith(kind) for span in spans) for kind in base_kinds]
        digest = hashlib.sha256(
            ",".join(span for span in spans if span.startswith(base_kinds)).encode()
        )
        expected.append((doc.doc_id, *counts, digest.hexdigest(), ",".join(spans)))
    assert any(row[1] for row in expected)
    assert as_multiset(jobs.secrets_found(spark, input_dir)) == as_multiset(expected)
