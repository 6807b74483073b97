"""Test the secret ledger against a reference built on Python's re module. All credentials are fake."""

import hashlib
import re
from dataclasses import replace
from random import Random

from shelfmark.llm import queries
from shelfmark.llm.secret_ledger import BASE_RULES, Rule, SecretLedger
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import make_df, collect_sorted, read_stored_rows

VERSIONS_SCHEMA = "path string, revision int, text string"
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
SECRET_RULES = {
    "assign": (
        rf"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "🍋",
        "é",
    ),
    *("abc", "hunter22", "AKIA", "Z" * 15, "Q", "0123456789ab", "f" * 23),
]


def expected_row(doc_id, text):
    findings = sorted(
        (match.start(), rule_idx, kind, match.end())
        for rule_idx, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in findings)
    counts = [sum(finding[2] == kind for finding in findings) for kind in SECRET_RULES]
    return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans


def collect_findings(scan):
    rows = scan.versions.collect()
    return sorted(
        (row.path, row.revision, [tuple(finding) for finding in row.findings])
        for row in rows
    )


def test_findings_match_reference_on_sample_documents(spark, data_dir):
    rows = read_stored_rows(data_dir, "documents")
    expected = sorted(expected_row(row["doc_id"], row["text"]) for row in rows)
    assert collect_sorted(queries.secret_findings(spark, data_dir)) == expected


def test_handles_edge_case_texts_and_conflicting_columns(spark, tmp_path):
    rng = Random(0)
    texts = [*EDGE_CASE_TEXTS, "token=token: abcdefg", "🍋 secret=abcdef " * 20_000]
    texts += ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(400)]
    with_conflicting_columns(documents(spark, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [expected_row(*row) for row in enumerate(texts)]
    assert collect_sorted(queries.secret_findings(spark, str(tmp_path))) == expected


def test_scans_only_new_blobs_and_rule_versions(spark, tmp_path):
    ledger = SecretLedger(spark, f"{tmp_path}/ledger")
    key_columns = ["path", "revision"]
    history = [
        ("a", 1, "token=hunter2"),
        ("a", 2, "clean"),
        ("copy", 1, "token=hunter2"),
    ]
    expected_findings = [("assign", 0, 6, 13)]

    first_scan = ledger.scan(
        make_df(spark, VERSIONS_SCHEMA, history), key_columns, BASE_RULES
    )
    assert collect_findings(first_scan) == [
        ("a", 1, expected_findings),
        ("a", 2, []),
        ("copy", 1, expected_findings),
    ]
    assert (first_scan.blobs_scanned, ledger.entries().count()) == (2, 6)

    versions_df = make_df(
        spark, VERSIONS_SCHEMA, [*history, ("a", 3, "token=hunter2"), ("b", 1, "new")]
    )
    second_scan = ledger.scan(versions_df, key_columns, BASE_RULES)
    assert ("a", 3, expected_findings) in collect_findings(second_scan)
    assert (second_scan.blobs_scanned, ledger.entries().count()) == (1, 9)

    stricter_rules = [replace(BASE_RULES[0], min_value_length=8), *BASE_RULES[1:]]
    assert not any(
        findings
        for *_, findings in collect_findings(
            ledger.scan(versions_df, key_columns, stricter_rules)
        )
    )
    assert ledger.entries().count() == 12

    cached_scan = ledger.scan(versions_df, key_columns, BASE_RULES)
    assert cached_scan.blobs_scanned == 0 and collect_findings(
        cached_scan
    ) == collect_findings(second_scan)


def test_handles_additional_rules_ties_null_keys_and_duplicates(spark, tmp_path):
    text = f"-----BEGIN RSA PRIVATE KEY----- ghp_{'Z' * 36} eyJ{'x' * 8}.eyJ{'y' * 8}.{'z' * 8}"
    ledger = SecretLedger(spark, f"{tmp_path}/ledger")
    versions_df = make_df(spark, VERSIONS_SCHEMA, [(None, None, text)] * 2)
    kinds = collect_sorted(
        ledger.scan(versions_df, ["path"]).versions, "path", "findings.kind"
    )
    assert kinds == [(None, ["private_key", "git_token", "web_token"])] * 2
    overlapping_rules = [Rule("second_by_name", "RSA"), Rule("first_by_name", "RS")]
    kinds = collect_sorted(
        ledger.scan(versions_df, ["path"], overlapping_rules).versions, "findings.kind"
    )
    assert kinds == [(["second_by_name", "first_by_name"],)] * 2


def test_handles_empty_input(spark, tmp_path):
    scan = SecretLedger(spark, f"{tmp_path}/ledger").scan(
        make_df(spark, VERSIONS_SCHEMA, []), ["path"]
    )
    assert (collect_sorted(scan.versions), scan.blobs_scanned) == ([], 0)
