"""Every credential in this file is made up for the tests."""

import random
import re
from dataclasses import replace

import pytest

from tests.comparison import sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus_df,
    assign_random_ids,
)
from tollhouse.llm.secret_scan import BASE_RULES, RULES, Rule, scan_for_secrets
from tollhouse.sources.files import Location
from tollhouse.sources.tables import Table

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


@pytest.fixture
def ledger(spark, tmp_path) -> Table:
    return Table(Location(spark, str(tmp_path / "ledger")))


def extract_spans(findings) -> list[tuple]:
    return [(finding["kind"], finding["start"], finding["end"]) for finding in findings]


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_python_regex_reference(spark, ledger):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        *"=: '😀\n",
        "AKIA",
        "ABCD1234",
        "0123456789ab",
    ]
    rng = random.Random(0)
    random_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *random_texts,
            *random_texts[:9],
            "token:token:abcdefg",
            "é token=abcdef " * 20_000,
        ]
    )
    actual = collect_by_doc_id(
        scan_for_secrets(make_corpus_df(spark, texts), ledger, BASE_RULES), "findings"
    )
    expected = {doc_id: reference_spans(text) for doc_id, text in texts.items()}
    assert {kind for spans in expected.values() for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert {
        doc_id: extract_spans(findings) for doc_id, findings in actual.items()
    } == expected


def test_extended_rules_detect_additional_secret_types(spark, ledger):
    texts = {
        1: "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END",
        2: "x eyJtYWRlIjoidXAifQ.bWFkZS11cA.bm90LXNpZ25lZA",
        3: "Bearer made-up-made-up-made-up",
        4: "https://someone:invented@host.example and https://host.example:80/a@b",
    }
    actual = collect_by_doc_id(
        scan_for_secrets(make_corpus_df(spark, texts), ledger), "findings"
    )
    assert {doc_id: extract_spans(findings) for doc_id, findings in actual.items()} == {
        1: [("private_key", 0, 45)],
        2: [("web_token", 2, 46)],
        3: [("bearer", 0, 30)],
        4: [("url_login", 8, 24)],
    }


def test_scans_only_new_blob_and_rule_version_pairs(spark, ledger):
    def scan(rows, rules):
        history_df = spark.createDataFrame(rows, "path string, commit int, text string")
        results = scan_for_secrets(
            history_df, ledger, rules, keys=["path", "commit"]
        ).collect()
        assert len(results) == len(rows)
        scan_count = sum(map(len, sorted_rows(ledger.read(), "rule_versions")))
        return {
            (row.path, row.commit): extract_spans(row.findings)
            for row in results
            if row.findings
        }, scan_count

    secret_spans = [("assign", 0, 12)]
    first_batch = [
        ("a", 1, "token=abcdef"),
        ("a", 1, "token=abcdef"),
        ("a", 2, "pin 1234"),
        (None, None, "token=abcdef"),
    ]
    assert scan(first_batch, BASE_RULES) == (
        {("a", 1): secret_spans, (None, None): secret_spans},
        2 * 3,
    )

    second_batch = [("a", 2, "pin 1234"), ("copy", 3, "token=abcdef"), ("new", 3, None)]
    assert scan(second_batch, BASE_RULES) == ({("copy", 3): secret_spans}, 3 * 3)

    pin_rule = Rule("pin", r"\d+", min_length=4)
    assert scan(second_batch, [*BASE_RULES, pin_rule]) == (
        {("copy", 3): secret_spans, ("a", 2): [("pin", 4, 8)]},
        3 * 4,
    )
    assert scan(second_batch, [replace(pin_rule, min_length=5)]) == ({}, 3 * 5)

    version_before = ledger.version().number
    assert scan(second_batch, [pin_rule]) == ({("a", 2): [("pin", 4, 8)]}, 3 * 5)
    assert ledger.version().number == version_before


def test_rule_versions_are_unique():
    assert len({rule.version for rule in RULES}) == len(RULES)
