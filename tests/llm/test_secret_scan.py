"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re

from cartlake.llm.secret_scan import scan_secrets
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA" + "Q7TEST2MADE4UP9Z"
PREFIXED_KEY = "glpat-" + "m4deUpF0rTheTest0nly"


def reference_spans(text):
    detectors = [
        ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in detectors
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, rows):
    """Scan ``(doc_id, text, repository, owner)`` rows and return the results by document ID."""
    return collect_by_id(
        scan_secrets(documents(spark, rows), owner="source", repository="lang")
    )


def test_base_spans_match_reference_implementation(spark):
    fragments = [
        "token",
        "API_KEY",
        "paſsword",
        "Secret'",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
    ]
    fragments += [
        "AKIA",
        "ABCDEFG8",
        "0123456789ab",
        "abcde",
        "token=",
        ACCESS_KEY,
        "f" * 23,
    ]
    rng = random.Random(4)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(400)
    ]
    texts += ["token=token: abcdefg", f"token={'ab' * 12} " * 5000]
    actual = scan(spark, enumerate(texts))
    for doc_id, text in enumerate(texts):
        spans = [
            (finding.kind, finding.start, finding.end)
            for finding in actual[doc_id].findings
            if finding.base
        ]
        assert spans == reference_spans(text), text


def test_owner_count_distinguishes_examples_from_live_credentials(spark, at_scale):
    multi_owner_rows = [
        (n, f"see {ACCESS_KEY}", f"repo{n % 6}", f"owner{n % 3}") for n in range(60)
    ]
    single_owner_rows = [
        (100 + n, "password = 'tr0ub4dor-x9'", f"repo{n}", "owner0") for n in range(9)
    ]
    other_rows = [
        (200, "token: your_token_here1", "r", "o"),
        (201, "secret=q8Zk2m1p", None, None),
    ]
    actual = scan(spark, multi_owner_rows + single_owner_rows + other_rows)

    def summarize_finding(doc_id):
        (finding,) = actual[doc_id].findings
        return finding.verdict, finding.n_owners, finding.n_repositories

    assert summarize_finding(0) == summarize_finding(59) == ("example", 3, 6)
    assert summarize_finding(100) == ("live", 1, 9)
    assert summarize_finding(200) == ("placeholder", 1, 1)
    assert summarize_finding(201) == ("live", 1, 1)


def test_extended_secret_kinds_are_reported_only_when_classified_as_live(spark):
    url = "db://admin:n0tReal77@host.invalid"
    multi_owner_rows = [(n, url, "r", f"owner{n}") for n in (1, 2, 3)]
    actual = scan(spark, [(0, f"é {PREFIXED_KEY}", "r", "a"), *multi_owner_rows])
    assert [
        (finding.kind, finding.start, finding.end) for finding in actual[0].findings
    ] == [("prefixed", 2, 28)]
    assert actual[1].findings == []
    assert [finding.kind for finding in scan(spark, [(1, url)])[1].findings] == [
        "url_password"
    ]
