"""Tests for secret scanning. All credentials are fake and grant no access."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from findling.llm import queries, secret_scan
from findling.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    redact_secrets,
    scan_secrets,
)
from findling.llm.trigram_queries import MATCH_ALL, build_trigram_query
from tests.helpers import LARGE_DATA_CONFIG, get_query_plan, settings_of
from tests.llm import brute_force
from tests.llm.samples import assert_extra_columns_preserved, documents

SECRET_SAMPLES = {
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nMADE/UP==\n-----END TEST PRIVATE KEY-----",
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-" + "X" * 12,
    "google": "AIza" + "X" * 35,
    "stripe": "sk_live_" + "X" * 20,
    "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
}


def format_secret_spans(row):
    return ",".join(f"{span.kind}:{span.start}:{span.end}" for span in row.secrets)


@pytest.mark.parametrize(
    "pattern",
    [rule.pattern for rule in RULES]
    + ["a(bc|d+e)f{2,}g?hi", "(ab){2}c[dD]e*", "ab.cd"],
)
@settings(deadline=None, max_examples=15)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    alphabet = st.characters(codec="ascii")
    text = data.draw(st.from_regex(pattern, alphabet=alphabet))
    query = build_trigram_query(pattern)
    assert query == MATCH_ALL or query.holds(lambda trigram: trigram in text.lower())


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert (
        build_trigram_query("abc|d")
        == build_trigram_query("(abc)?")
        == build_trigram_query("äöü")
        == MATCH_ALL
    )
    query = build_trigram_query("Abcd.*(efg|hij)")
    assert query.holds({"abc", "bcd", "hij"}.__contains__)
    assert not query.holds({"abc", "efg", "hij"}.__contains__)


@pytest.mark.parametrize("profile", [{}, LARGE_DATA_CONFIG])
def test_base_rule_spans_match_brute_force(spark, profile):
    rng = random.Random(0)
    parts = [
        "PassWord",
        "token",
        "api_key",
        "apikey",
        "ſecret",
        "toKen",
        "=",
        " : ",
        '"',
        "AKIA",
    ]
    parts += ["0123abcd", "X" * 13, "Y" * 14, "a" * 12, " ", "\n", "🙂", "İ", "x" * 509]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(600)]
    texts += [None, "", "token=secret: abcdefghijkl", ("é" * 9 + "f" * 16) * 20_000]
    rows = [(i % 500 or None, text) for i, text in enumerate(texts + texts[:9])]
    with settings_of(spark, profile):
        scanned_df = scan_secrets(documents(spark, rows), BASE_RULES)
        actual = scanned_df.collect()
    assert len(actual) == len(rows) and "Python" not in get_query_plan(scanned_df)
    assert [format_secret_spans(row) for row in actual] == [
        brute_force.find_base_secrets(row.text) for row in actual
    ]
    assert {span.kind for row in actual for span in row.secrets} == {
        "assign",
        "access",
        "hex",
    }
    assert_extra_columns_preserved(actual)


def test_detects_known_formats_with_full_index(spark):
    secrets = SECRET_SAMPLES | {"bearer": "Y" * 24, "url_password": "madeup"}
    text = " ü ".join(
        [*SECRET_SAMPLES.values(), "Bearer " + "Y" * 24, "db://me:madeup@host.invalid"]
    )
    df = documents(spark, {1: text})
    [row] = scan_secrets(df, postings=secret_scan.trigram_postings(df)).collect()
    assert {span.kind: text[span.start : span.end] for span in row.secrets} == secrets


def test_verifies_only_index_candidates(spark):
    df = documents(spark, {1: "password=" + "a" * 16})
    [row] = scan_secrets(
        df, postings=secret_scan.trigram_postings(df, ["pas"])
    ).collect()
    assert format_secret_spans(row) == "hex:9:25"


def test_redaction_merges_overlapping_spans(spark):
    texts = {1: "ü token=xx0123456789abcdefyy ö " + "f" * 16, 2: "clean", 3: None}
    redacted_df = redact_secrets(scan_secrets(documents(spark, texts))).select(
        "doc_id", "text"
    )
    assert dict(redacted_df.collect()) == texts | {1: "ü token=[SECRET] ö [SECRET]"}


def test_handles_empty_input_and_rejects_empty_match_pattern(spark):
    assert scan_secrets(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match=re.escape("matches the empty text")):
        SecretRule("anything", "a*")


def test_reported_assignment_span_includes_key_name(spark, tmp_path):
    text = '🙂 Token = "' + "f" * 16 + '" password=too_short AKIA' + "X" * 14
    documents(spark, {1: text}).write.parquet(str(tmp_path / "documents.parquet"))
    [row] = queries.secret_spans(spark, str(tmp_path)).collect()
    spans = "assign:2:27,hex:11:27,access:48:66"
    assert row == (1, 1, 1, 1, brute_force.sha256(spans), spans)
