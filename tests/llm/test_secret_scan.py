"""Tests for pattern-based and assignment-based secret detection. All credentials are fake."""

import hashlib
import random
import re
import time
from pathlib import Path

import pytest

from pairstats.llm.pii import redact_personal_data
from pairstats.llm.secret_scan import (
    find_secrets,
    redact_secrets,
    secret_spans,
    find_secrets_in_text,
    score_name_sensitivity,
)
from tests.llm.support import (
    documents,
    collect_by_doc_id,
    format_spans,
    read_table_rows,
)
from tests.support import assert_same_rows, get_physical_plan

SECRET_ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def plain_spans(text):
    spans = [
        ("assign", *m.span())
        for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def literals(text):
    return [
        text[start:end]
        for kind, start, end in find_secrets_in_text(text)
        if kind == "literal"
    ]


def test_base_spans_match_reference_regexes():
    rng = random.Random(1)
    fragments = [*"  ==:\"'\n+$<>\\é\U0001f600", "Token", "api_key", "ſecret"]
    fragments += ["AKIA", "QRS45678", "0123456789ab"]
    for _ in range(5000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 25)))
        assert [
            span for span in find_secrets_in_text(text) if span[0] != "literal"
        ] == plain_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('db_pwd = "c0rrect horse!"', ["c0rrect horse!"]),
        ("const signingKey: string = `Zx81-qq`;", ["Zx81-qq"]),
        ('{"user": "ann", "clientCredentials": "k9#mPq2z"}', ["k9#mPq2z"]),
        ("auth:\n  passphrase: tr0ub4dor  # rotate", ["tr0ub4dor"]),
        ("export DB_PASS=s3cr3t!x", ["s3cr3t!x"]),
        ("run --access-key=Qw12Er34 --verbose", ["Qw12Er34"]),
        ("$config['pwd'] => 'a\\'b-12345'", ["a\\'b-12345"]),
        ('#define DB_PWD "Zq87xK"\nENV APP_PWD Kx78qZ', ["Zq87xK", "Kx78qZ"]),
        ('private_key = """Zq8"7\nxK"""', ['Zq8"7\nxK']),
        ("<password>open sesame</password>", ["open sesame"]),
        ('a := "Zq8"\nb = a\nnote = "unrelated"\npwd = b + "7xK"', ["Zq8", "7xK"]),
        ('t = "Zq87xKw2"\nheaders = {"Authorization": f"{t}"}', ["Zq87xKw2"]),
        ('PART=Zq87xKw2\nAUTH="${PART}"', ["Zq87xKw2"]),
        ('db = connect(host, pwd="Zq87xK")', ["Zq87xK"]),
        ('pwd = "Zq8"\npwd += "7xK"', ["Zq8", "7xK"]),
        ('pwd = ("Zq8" "7xK")', ["Zq8", "7xK"]),
        ('v = "first-1"\nv = "second-2"\npwd = v', ["second-2"]),
        ("it's late, and pwd = 'Zq87xK' isn't safe", ["Zq87xK"]),
        ('source.setPassword("Zq87xK");', ["Zq87xK"]),
        ('v = "Zq87xK"\nclient = builder.withApiKey(v)', ["Zq87xK"]),
        ('set_options(pwd="Zq87xK")', ["Zq87xK"]),
        ("define('DB_PASSWORD', 'Zq87xK');", ["Zq87xK"]),
        ('props.put("ssl.key.password",\n    "Zq87xK")', ["Zq87xK"]),
        ('v = os.environ.get("DB_PWD", "Zq87xK")', ["Zq87xK"]),
        ('<add key="MailServerApiKeyForStaging" value="Zq87xK"/>', ["Zq87xK"]),
        ("- name: DB_PWD\n  value: Zq87xK\n- name: HOST\n  value: db-0001", ["Zq87xK"]),
        ('{\n  "db_pwd":\n    "Zq87xK"\n}', ["Zq87xK"]),
        ('auth:\n  "db_pwd": "Zq87xK"', ["Zq87xK"]),
        (
            "db:\n  password: |-\n    Zq87\n\n    xK w2\n  host: db-0001",
            ["Zq87\n\n    xK w2"],
        ),
        ('app.conf: >\n  mode = "fast-01"\n  pwd = "Zq87xK"', ["Zq87xK"]),
        ('user, pwd = "ann-1234", "Zq87xK"', ["Zq87xK"]),
        ('const [pwd, user] = ["Zq87xK", "ann-1234"];', ["Zq87xK"]),
        ('connect(\n    host, pwd="Zq87xK", user="ann-1234")', ["Zq87xK"]),
        (r'body = "{\"user\": \"ann-1234\", \"db_pwd\":\n \"Zq87xK\"}"', ["Zq87xK"]),
        (r'{"log": "{\"body\": \"{\\\"pwd\\\": \\\"Zq87xK\\\"}\"}"}', ["Zq87xK"]),
        (r'cut = "{\"pwd\": \"Zq87xK\", \"next\": \"off', ["Zq87xK"]),
        ("<name>store.secret.key</name>\n<value>Zq87xK</value>", ["Zq87xK"]),
    ],
)
def test_detects_literals_assigned_to_sensitive_names(text, expected):
    assert literals(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        'greeting = "Zq87xKmm"',
        'pwd = os.getenv("DATABASE_PWD")',
        "pwd = form.field",
        'pwd = "<your password>"',
        'pwd = "${FROM_THE_VAULT}"',
        'pwd_file = "/etc/app/pwd1"',
        'if pwd == "Zq87xKmm":',
        'pwd = "short"',
        "They crossed the pass: nobody followed.",
        'token = "Zq87xKmm"',
        'vault.getPassword("mail-server-01")',
        'rows.select("password", "user_name")',
        "db:\n  password: |\n  host: db-0001",
        'settle_token("invoice-2291")',
        'name: password\ntype: text\nvalue: "Zq87xKmm"',
    ],
)
def test_literal_scan_skips_harmless_or_already_detected_values(text):
    assert literals(text) == []


def test_name_sensitivity_matches_whole_words():
    assert (
        score_name_sensitivity("AWSSecretKey")
        == score_name_sensitivity("x-api-key")
        == 1
    )
    assert (
        score_name_sensitivity("compass")
        == score_name_sensitivity("author")
        == score_name_sensitivity("publicKey")
        == 0
    )


def test_handles_long_assignment_chains_and_long_lines():
    assignment_chain = "".join(f"v{n + 1} = v{n} + v{n}\n" for n in range(20_000))
    assert literals(f'v0 = "Zq8"\n{assignment_chain}pwd = v20000') == ["Zq8"]
    for unit in (
        "a",
        "a=",
        'a="',
        "<a>",
        "a: ",
        "-",
        "\\",
        "a=(",
        "setA(",
        "a=set",
        "put('a',",
    ):
        assert literals("x = " + unit * 100_000 + "(") == []


@pytest.mark.parametrize(
    "unit",
    [
        r"<a href=\"/p\">x</a> ",
        r"a=b\" ",
        r"a=\` ",
        r"a=\\\"b=\" ",
        "a: |\n ",
        "a, ",
        "a, b = 1\n",
    ],
)
def test_scan_scales_linearly_without_truncating_input(unit):
    def time_scan(size):
        start_time = time.process_time()
        assert literals(f"x = \"{unit * (size // len(unit))} ;\npwd = 'Zq87xK'") == [
            "Zq87xK"
        ]
        return time.process_time() - start_time

    assert time_scan(1_000_000) < 30 * time_scan(100_000) + 0.1


def test_span_offsets_use_code_points(spark):
    texts = [None, "", "\U0001f600é pwd='Zq87xK'"]
    secrets_df = find_secrets(documents(spark, texts))
    assert collect_by_doc_id(secrets_df, "spans") == [[], [], [("literal", 8, 14)]]


def test_redaction_changes_only_secrets_and_length(spark):
    texts = [None, "", "plain", f"é pwd='Zq87xK' token={'0a' * 12} end"]
    docs_df = documents(spark, texts).selectExpr("*", "1 AS spans", "2 AS row")
    expected_df = documents(spark, [*texts[:3], "é pwd='<SECRET>' <SECRET> end"])
    assert redact_secrets(docs_df).dtypes == docs_df.dtypes
    assert_same_rows(
        redact_secrets(docs_df), [(*row, 1, 2) for row in expected_df.collect()]
    )
    assert redact_secrets(docs_df.limit(0)).isEmpty()


def test_jvm_redaction_removes_base_spans_and_preserves_clean_text(spark):
    rng = random.Random(2)
    fragments = [
        *"  ==:\n+é\U0001f600",
        "Token",
        "api_key",
        "AKIA",
        "QRSTUVWX",
        "abcdefabcdef",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)]
    redacted_df = redact_personal_data(documents(spark, texts), with_secrets=True)
    assert "Python" not in get_physical_plan(redacted_df)
    assert sum(map(bool, map(plain_spans, texts))) > 100
    for text, redacted_text in zip(texts, collect_by_doc_id(redacted_df, "text")):
        assert not plain_spans(redacted_text) and (redacted_text != text) == bool(
            plain_spans(text)
        )


def test_secret_spans_query_reports_base_spans(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.01"))
    expected = {
        row["doc_id"]: plain_spans(row["text"]) for row in read_table_rows(data_dir)
    }
    assert any(expected.values())
    for row in secret_spans(spark, data_dir).collect():
        spans = expected.pop(row.doc_id)
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert (
            row.base_sha256 == hashlib.sha256(format_spans(spans).encode()).hexdigest()
        )
        assert row.spans == format_spans(spans)
    assert not expected
