"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from featurewatch.llm import jobs
from featurewatch.llm.secret_scan import SecretScanner, window_entropies
from tests.llm.texts import generate_prose
from tests.support import assert_rows, rows

FAKE_SECRET = "q7Zp2LmX9vRt4KbW8nYc3HsD6fJ"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_KINDS = ("assign", "access", "hex")


def known_shapes(text):
    spans = [
        (*m.span(), 0)
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 12
    ]
    spans += [
        (*m.span(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
    ]
    spans += [(*m.span(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [
        (SECRET_KINDS[kind], start, end)
        for start, end, kind in sorted(spans, key=lambda span: (span[0], span[2]))
    ]


@pytest.fixture
def scan(docs):
    def find_spans(texts, scanner=SecretScanner()):
        results = (
            docs(texts)
            .select("doc_id", scanner.find(col("text")))
            .orderBy("doc_id")
            .collect()
        )
        return [list(map(tuple, row[1])) for row in results]

    return find_spans


def test_incremental_entropy_matches_brute_force():
    text = "".join(random.Random(1).choices("aaabcdé1", k=3000))
    counts = [
        Counter(text[start : start + 20]).values() for start in range(len(text) - 19)
    ]
    expected = [-sum(n / 20 * math.log2(n / 20) for n in window) for window in counts]
    assert list(window_entropies(text, 20)) == pytest.approx(expected)
    assert list(window_entropies("short", 20)) == []


def test_known_patterns_match_regex_reference(scan):
    parts = [
        *"= :'\"😀",
        "Token",
        "toKen",
        "API_key=",
        "passwd",
        "AKIA",
        "QQQQQQQ",
        "0a1b2c3d",
        "x.y",
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000)]
    assert [
        [span for span in spans if span[0] in SECRET_KINDS] for spans in scan(texts)
    ] == list(map(known_shapes, texts))


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ],
)
def test_detects_random_keys_without_known_pattern(scan, alphabet):
    rng = random.Random(3)
    results = scan([f"é {''.join(rng.choices(alphabet, k=40))}." for _ in range(300)])
    assert sum([span[1:] for span in spans] == [(2, 42)] for spans in results) >= 294


def test_detects_key_inside_padding_and_at_end_of_long_text(scan):
    long_text = generate_prose(1, 200_000)
    assert scan(
        ["z" * 100 + FAKE_SECRET + "z" * 100, f"{long_text} {FAKE_SECRET}"]
    ) == [
        [("entropy_base64", 0, 227)],
        [("entropy_base64", len(long_text) + 1, len(long_text) + 28)],
    ]


def test_allow_list_suppresses_false_positives_but_not_known_patterns(scan):
    non_secrets = [
        "3F2504E0-4F89-41D3-9A0C-0305E82C3301",
        f"sha256-{FAKE_SECRET}",
        "QuickBrownFoxJumpsOverLazyDog",
        "org/jackdaws_love/my-big/v2/sphinx_of/QUARTZ/2024",
        string.ascii_lowercase,
        "Donaudampfschifffahrtsgesellschaft",
    ]
    assert scan(non_secrets) == [[]] * len(non_secrets)
    assert scan(non_secrets[1:3], SecretScanner(allow_list=())) == [
        [("entropy_base64", 0, n)] for n in (34, 29)
    ]
    assert scan(
        [FAKE_SECRET, f"token={FAKE_SECRET}"], SecretScanner(allow_list=[FAKE_SECRET])
    ) == [[], [("assign", 0, 33)]]


def test_redaction_removes_all_secrets_and_preserves_other_text(docs, scan):
    texts = [
        None,
        "",
        "plain",
        "plain",
        f'😀 token = "{"ab12" * 8}" and {FAKE_SECRET}, AKIA{"Z" * 16}',
    ]
    expected = [None, "", "plain", "plain", '😀 [SECRET]" and [SECRET], [SECRET]']
    assert_rows(
        docs(texts).withColumn("text", SecretScanner().redact(col("text"))),
        enumerate(expected),
    )
    assert scan(expected) == [[]] * 5 and scan([]) == []


def test_secret_findings_job_matches_reference(spark, data_dir, corpus):
    expected = []
    for doc_id, text in corpus.items():
        spans = known_shapes(text or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in SECRET_KINDS]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    findings = jobs.secret_findings(spark, data_dir)
    assert_rows(findings.drop("spans"), expected)
    assert (
        rows(findings.filter("n_assign + n_access + n_hex = 0 AND spans <> ''")) == []
    )
