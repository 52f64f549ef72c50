"""Tests for secret detection and redaction. All keys and passwords are synthetic."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, documents, generate_text
from tillhouse.llm import jobs, secrets

ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RANDOM_KEY = "q7ZkP2xV9mLt4RbW8cYd1NfH"


def find_secrets_by_regex(text, group=2):
    text = text or ""
    spans = [
        (m.start(group), 0, m.end())
        for m in re.finditer(ASSIGNMENT, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    spans += [
        (m.start(), 1, m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        (m.start(), 2, m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 32
    ]
    return [
        (secrets.SECRET_KINDS[rank], start, end) for start, rank, end in sorted(spans)
    ]


def found(spark, *texts, **options):
    rows = secrets.find_secrets(
        documents(spark, list(enumerate(texts)), "secrets"), **options
    ).collect()
    return [[tuple(span) for span in row.secrets] for row in rows]


def test_patterns_match_brute_force(spark):
    rng = random.Random(3)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        " ",
        " ",
        "=",
        ":",
        '"',
        "'",
        "🙂",
        "é",
        "\n",
    ]
    fragments += ["AKIA", "x", "0123abcd" * 2, "ABCD1234", "short"]
    rows = [(i, "".join(rng.choices(fragments, k=80))) for i in range(300)]
    rows += [
        (300, f"é token='{'ab12' * 9}' " * 20_000),
        (301, "token=a token=token=abcdefgh"),
        *EDGE_CASE_ROWS,
    ]
    result = secrets.find_secrets(documents(spark, rows, "secrets")).collect()
    assert sorted_rows((row.doc_id, row.text) for row in result) == sorted_rows(rows)
    assert {span.kind for row in result for span in row.secrets} >= {
        "assign",
        "access",
        "hex",
    }
    for row in result:
        assert [
            tuple(span) for span in row.secrets if span.kind != "entropy"
        ] == find_secrets_by_regex(row.text)


def test_scan_job_includes_variable_name_in_assignment_span(spark, tmp_path):
    texts = [f"🙂 Token = '{'ab12' * 8}'", f"passwd:{RANDOM_KEY} token=short"]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = jobs.scan_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.spans for row in rows] == ["assign:2:43,hex:11:43", "assign:0:31"]


def test_sliding_window_entropy_matches_brute_force(spark):
    rng = random.Random(4)
    alphabets = ("a", "ab", string.hexdigits, string.ascii_letters + "+/_-")
    candidates = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in (20, 21, 300)
    ]
    df = documents(spark, list(enumerate(candidates))).select(
        "text", secrets.max_window_entropy(col("text"), 20)
    )
    for text, entropy_bits in df.collect():
        windows = (
            Counter(text[start : start + 20]).values()
            for start in range(len(text) - 19)
        )
        entropies = (
            -sum(count / 20 * math.log2(count / 20) for count in counts)
            for counts in windows
        )
        assert entropy_bits == pytest.approx(max(entropies), abs=1e-9)


def test_detects_random_keys_and_ignores_benign_strings(spark):
    rng = random.Random(5)
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    )
    keys = [
        "".join(rng.choices(alphabet, k=40))
        for alphabet in alphabets
        for _ in range(50)
    ]
    assert (
        sum(
            spans == [("entropy", 2, 42)]
            for spans in found(spark, *(f"🙂 {key}." for key in keys))
        )
        >= 145
    )
    benign_texts = [
        generate_text(1, 200, syllables=12),
        "AbstractSingletonProxyFactoryBean",
        "4111111111111111222233",
        "z1" * 30,
    ]
    assert found(spark, *benign_texts) == [[]] * 4


def test_detects_key_inside_low_entropy_string(spark):
    assert found(spark, f"{'z' * 50_000}{RANDOM_KEY}{'z' * 50}") == [
        [("entropy", 0, 50_074)]
    ]


def test_allow_list_suppresses_entropy_matches_but_not_pattern_matches(spark):
    placeholder = f"{RANDOM_KEY[:12]}EXAMPLE{RANDOM_KEY[12:]}"
    texts = (
        "3f2b8c1e-9d4a-4b7e-a6c5-0e1f2d3c4b5a",
        f"sha256-{RANDOM_KEY}",
        placeholder,
        f"token={placeholder}",
    )
    assert found(spark, *texts) == [[], [], [], [("assign", 6, 37)]]
    assert found(spark, placeholder, allow_list=[]) == [[("entropy", 0, 31)]]


def test_benign_substring_does_not_suppress_adjacent_key(spark):
    texts = (
        f"/api/webhooks/12/{RANDOM_KEY}",
        f"resample_{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    )
    assert found(spark, *texts) == [[("entropy", 0, len(text))] for text in texts]


def test_overlapping_secrets_are_redacted_with_single_mask(spark):
    texts = [
        f"é token=x.{'ab12' * 9}.y and {RANDOM_KEY}",
        f"{RANDOM_KEY} 🙂",
        "clean",
        "",
        None,
    ]
    df = secrets.find_secrets(documents(spark, list(enumerate(texts))))
    masked = [
        row[0]
        for row in df.select(secrets.redact(col("text"), col("secrets"), "#")).collect()
    ]
    assert masked == ["é token=# and #", "# 🙂", "clean", "", None]


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    result = secrets.find_secrets(documents(spark, []))
    assert (
        result.collect() == []
        and "Python" not in result._jdf.queryExecution().executedPlan().toString()
    )
