"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from storemart.llm import queries
from storemart.llm.secret_scan import (
    PATTERNS,
    find_secrets,
    scan_text,
    score_name_sensitivity,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    deterministic_settings,
    with_conflicting_columns,
)
from tests.support import query_duckdb, rows_of


def _find_assigned_secrets(text):
    return [
        (span.kind, text[span.start : span.end])
        for span in scan_text(text)
        if span.kind not in PATTERNS
    ]


@pytest.mark.parametrize(
    "text",
    [
        'db_pass = "k3!Vq9#zLm"',
        "export DB_PWD=k3!Vq9#zLm",
        '{"clientSecret": "k3!Vq9#zLm", "port": 80}',
        "smtp:\n  password: k3!Vq9#zLm\n",
        "'auth' => 'k3!Vq9#zLm',",
        "signingKey := `k3!Vq9#zLm`",
        'api_key: str = "k3!Vq9#zLm"',
        'config["passphrase"] = "k3!Vq9#zLm"',
        '#define WIFI_PASS "k3!Vq9#zLm"',
        "ENV ADMIN_PASSWORD k3!Vq9#zLm",
        "login --user amy --password k3!Vq9#zLm",
        'source.setPassword("k3!Vq9#zLm");',
        'props.put("db.password", "k3!Vq9#zLm");',
        "<password> k3!Vq9#zLm </password>",
        '<add key="StorageToken" value="k3!Vq9#zLm"/>',
        "- name: DB_PASSWORD\n  value: k3!Vq9#zLm",
        'url = "Server=db;Pwd=k3!Vq9#zLm;Port=1"',
        'secret = """k3!Vq9#zLm"""',
    ],
)
def test_detects_literal_assigned_to_sensitive_name_in_any_syntax(text):
    assert _find_assigned_secrets(text) == [("literal", "k3!Vq9#zLm")]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('a = "k3!Vq9#zLm"\nb = a\nself.password = b', [("propagated", "k3!Vq9#zLm")]),
        (
            'a = "Tr0ub4"; db_pass = a + "dor&3"',
            [("propagated", "Tr0ub4"), ("literal", "dor&3")],
        ),
        ('P=k3Vq9\nTOKEN="${P}zLm7"', [("propagated", "k3Vq9"), ("literal", "zLm7")]),
        ('p = "k3Vq9"\ntoken = f"7{p}"', [("propagated", "k3Vq9"), ("literal", "7")]),
        (
            "$a = 'k3Vq9'; $pwd = $a . 'zLm7';",
            [("propagated", "k3Vq9"), ("literal", "zLm7")],
        ),
        (
            'a = "k3V"\na += "q9z"\nlogin(password=a)',
            [("propagated", "k3V"), ("propagated", "q9z")],
        ),
        (
            'secret = (\n  "k3Vq9"\n  "zLm7"\n)',
            [("literal", "k3Vq9"), ("literal", "zLm7")],
        ),
        (
            'a = "0ld!Va1ue"\na = "n3w!Va1ue"\npassword = a',
            [("propagated", "n3w!Va1ue")],
        ),
        ('a = "k3!Vq9#zLm"\na = input()\npassword = a', []),
    ],
)
def test_constants_are_propagated(text, expected):
    assert _find_assigned_secrets(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        'greeting = "k3!Vq9#zLm"',
        'password = os.environ["DB_PASSWORD"]',
        "password = getpass()",
        'password = "${DB_PASSWORD}"',
        'password = "<your password>"',
        "password = None",
        'password_prompt = "Typ3 it h3re"',
        'if password == "": fail()',
        "Here is the secret: practise every day.",
    ],
)
def test_ignores_non_sensitive_names_placeholders_and_prose(text):
    assert _find_assigned_secrets(text) == []


def test_name_sensitivity_depends_on_suffix():
    assert (
        score_name_sensitivity("AWS_SECRET_ACCESS_KEY")
        == score_name_sensitivity("dbpassword")
        == score_name_sensitivity("apiKeyValue")
        == 1
    )
    assert (
        score_name_sensitivity("token_count")
        == score_name_sensitivity("compass")
        == score_name_sensitivity("monkey")
        == score_name_sensitivity("_")
        == 0
    )


@deterministic_settings
@given(
    st.lists(
        st.sampled_from(
            [
                "token",
                "a",
                "=",
                ":",
                "+",
                '"',
                "'",
                " ",
                "\n",
                "(",
                "${",
                "}",
                "<",
                "k3Vq9zLm",
            ]
        )
    )
)
def test_span_offsets_and_scores_are_within_bounds(parts):
    text = "".join(parts)
    assert all(
        0 <= span.start < span.end <= len(text) and 0.5 <= span.score <= 1
        for span in scan_text(text)
    )


@pytest.mark.parametrize(
    "unit",
    [
        "a=",
        'a="',
        "a = a + a\n",
        '"a="+',
        "<a>",
        "a.",
        "a-",
        "password ",
        "token=a\n",
        "--a ",
    ],
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    scan_text('a = "k3Vq9"\n' + unit * 40_000)
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows_and_empty_input(spark):
    actual = rows_of(
        find_secrets(with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS)))
    )
    assert [spans for _, spans in actual] == [[]] * len(EDGE_CASE_ROWS)
    assert find_secrets(make_corpus(spark, [])).count() == 0


def _reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (m.start(), 0, m.end())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        (m.start(), 1, m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        (m.start(), 2, m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [
        f"{('assign', 'access', 'hex')[kind]}:{start}:{end}"
        for start, kind, end in sorted(spans)
    ]


def test_query_reports_fixed_pattern_matches_with_code_point_offsets(
    spark, sample_dir, tmp_path
):
    edge_cases = [
        "😀 ToKeN = '" + "ab" * 12,
        "token=abc token=abcdef",
        "AKIA" + "A" * 15,
        "ſecret=abcdef toKen=abcdef",
        None,
    ]
    rows = query_duckdb(sample_dir, "SELECT doc_id, text FROM documents") + list(
        enumerate(edge_cases, start=-9)
    )
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    for actual, (doc_id, text) in zip(
        rows_of(queries.secret_scan(spark, str(tmp_path))), sorted(rows), strict=True
    ):
        expected_spans = _reference_spans(text or "")
        counts = [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in ("assign", "access", "hex")
        ]
        assert actual[:5] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert set(expected_spans) <= set(actual[5].split(","))
