"""Tests for the trigram-indexed secret scan against a full regex scan. All credentials are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import queries, secret_scan
from forecourt.llm.trigram_query import AllOf, AnyOf, required_trigrams
from tests.llm.corpus import make_document, edge_case_documents, write_corpus
from tests.support import assert_same_rows

BASE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
EXAMPLES = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "jwt": "eyJmadeupxyz.eyJmadeupxyz.madeupxyz",
    "bearer": "Bearer " + "madeup1" * 3,
    "url_login": "ftp://nobody:madeup@",
    "github": "ghp_" + "madeup" * 6,
    "slack": "xoxb-" + "madeup" * 2,
    "google": "AIza" + "xyzzy" * 7,
    "stripe": "sk_live_" + "madeup" * 3,
}

patterns = st.recursive(
    st.sampled_from(["a", "B", "ab", "abc", "é", "[ab]", "[^a]", ".", r"\b", "(?!c)"]),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("(?:{}|{})".format, inner, inner),
        st.builds("(?i:{})".format, inner),
        st.builds(
            "({}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{4,}"]),
        ),
    ),
    max_leaves=8,
)


def matches_query(query, text):
    if query is None or isinstance(query, bytes):
        return query is None or query in text.encode().lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


@settings(deadline=None, max_examples=500, derandomize=True)
@given(
    patterns,
    st.lists(
        st.sampled_from(["a", "b", "B", "c", "ab", "abc", "é", " "]), max_size=6
    ).map("".join),
)
def test_trigram_query_has_no_false_negatives(pattern, text):
    assert not re.search(pattern, text, re.ASCII) or matches_query(
        required_trigrams(pattern), text
    )


@pytest.mark.parametrize(
    "pattern, query",
    [
        (r"AKIA\w+", AllOf((b"aki", b"kia"))),
        (r"(key|pin)s?\d", AnyOf((b"key", b"pin"))),
        (r"abc.*xyz", AllOf((b"abc", b"xyz"))),
        (r"[0-9a-f]{24,}", None),
        (r"abcd|x", None),
    ],
)
def test_extracts_required_trigrams(pattern, query):
    assert repr(required_trigrams(pattern)) == repr(query)


def test_base_findings_match_full_scan(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "PassWord",
        "passwd",
        "secret",
        "ſecret",
        "token",
        "API_KEY",
        "apikey",
        "AKIA",
    ]
    parts += ["Q7" * 8, "0a" * 6, "0a" * 12, "abcde", "x", "é🙂", "\n", *" =:'\"" * 2]
    rows = edge_case_documents() + [
        make_document(doc_id, "".join(rng.choices(parts, k=30)))
        for doc_id in range(600)
    ]
    rows.append(make_document(700, "lo " * 500_000 + "token=madeup"))

    def reference_findings(doc_id, text, *_):
        spans = sorted(
            (match.start(), rule_index, kind, match.end())
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                BASE_RULES.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        return (
            doc_id,
            *(serialized.count(kind) for kind in BASE_RULES),
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    assert_same_rows(
        queries.secret_findings(spark, write_corpus(tmp_path, rows)),
        [reference_findings(*row) for row in rows],
    )


def test_persisted_index_supports_extended_rules(spark, tmp_path):
    rows = [(kind, f"é {secret} é") for kind, secret in EXAMPLES.items()]
    docs = spark.createDataFrame(rows, "kind string, text string")
    secret_scan.build_index(docs.coalesce(2)).write.parquet(str(tmp_path / "index"))
    findings = secret_scan.search(spark.read.parquet(str(tmp_path / "index")))
    expected = [
        (kind, kind, 2, 2 + len(secret), "é [REDACTED] é")
        for kind, secret in EXAMPLES.items()
    ]
    assert_same_rows(
        findings.selectExpr("row.kind AS planted", "inline(spans)", "redacted"),
        expected,
    )
    assert_same_rows(
        secret_scan.redact(docs), [(kind, "é [REDACTED] é") for kind in EXAMPLES]
    )


def test_redaction_merges_overlaps_and_changes_nothing_else(spark, tmp_path):
    secret_doc = make_document(1, f'a token = "{"0a" * 20}" b AKIA{"Q" * 16}')
    docs = queries.read_table(
        spark, write_corpus(tmp_path, [secret_doc, *edge_case_documents()]), "documents"
    )
    expected = docs.replace(secret_doc[1], 'a [REDACTED]" b [REDACTED]', "text")
    assert_same_rows(secret_scan.redact(docs), expected)


def test_redacts_entire_private_key_in_each_format(spark):
    # The body is "made up!" encoded in Base64, not a real key.
    body = "bWFkZSB1cCEg" * 5
    header = "-----BEGIN RSA PRIVATE KEY-----"
    footer = "-----END RSA PRIVATE KEY-----"
    keys = {
        "encrypted": f"{header}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n{body}\n{footer}",
        "escaped": rf"{header}\n{body}\n{footer}",
        "cut_off": f"{header}\r\n{body}\r\n{body}",
        "block": f"-----BEGIN PGP PRIVATE KEY BLOCK-----\n\n{body}\n=AAAA\n-----END PGP PRIVATE KEY BLOCK-----",
        "mentioned": header,
    }
    docs = spark.createDataFrame(
        [(form, f"ka {key} lo mi") for form, key in keys.items()],
        "form string, text string",
    )
    assert_same_rows(
        secret_scan.redact(docs), [(form, "ka [REDACTED] lo mi") for form in keys]
    )
