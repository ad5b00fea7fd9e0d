"""Credential detection and redaction using a trigram inverted index.

The index is partitioned by document: each row is a segment holding half a megabyte of documents and their posting
lists. Each rule's pattern is converted to a Boolean trigram query, evaluated by intersecting and unioning postings, and
the pattern runs only on the resulting candidates. A rule with no required trigrams runs on every text. Postings are
co-located with their documents, so there is no shuffle and no posting list grows with the corpus, even for common
trigrams.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_union,
    coalesce,
    col,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, MapType, StructType

from forecourt.llm.batches import to_list_array, map_texts, make_text_udf
from forecourt.llm.trigram_query import Query, evaluate, required_trigrams, trigrams_in

PLACEHOLDER = "[REDACTED]"


class Rule(NamedTuple):
    """A detection rule for one `kind` of secret. `pattern` is compiled with `re.ASCII`, and its leftmost
    non-overlapping matches are reported if their capture `group` has at least `least_length` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Match an ASCII-armoured key through its END line, including any headers and escaped line breaks.
# If the key is truncated, match its complete lines.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[\w\s+/=\\:,.()]|-(?!-))*+-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    r"|(?:(?:\s|\\[rn])++[A-Za-z0-9+/=]{40,})*+)"
)

# The base rules plus the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    Rule("private_key", _PRIVATE_KEY),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bbearer +(?=[a-z._~+/-]*\d)[\w.~+/-]{20,}=*"),
    Rule("url_login", r"\b[a-z]{2,16}://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
)

_FINDINGS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long>>, redacted string"
)


def build_index(docs: DataFrame) -> DataFrame:
    """Build segments of full `rows` and all their trigram `postings`, to store and `search` with any rules."""
    return _build_segments(docs, None)


def search(index: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each indexed `row` with its matching `spans` and its `redacted` text (null if nothing matched).

    A span holds the `kind`, `start` and exclusive `end` of a full match, in code points. Spans are sorted by start,
    then by rule order. In the redacted text, each group of overlapping spans is replaced by a single placeholder.
    """
    queries = [required_trigrams(rule.pattern) for rule in rules]
    all_indices = sequence(lit(0), size("rows") - 1)
    candidates = F.array(
        *(
            all_indices if query is None else _matching_row_indices(query)
            for query in queries
        )
    )
    rows = index.select(candidates.alias("candidates"), "rows").select(
        "candidates", posexplode("rows")
    )
    rule_mask = F.array(
        *(array_contains(col("candidates")[i], col("pos")) for i in range(len(rules)))
    )
    findings = make_text_udf(
        partial(_verify_candidates, tuple(rules)), _FINDINGS_SCHEMA
    )("col.text", rule_mask)
    return rows.select(col("col").alias("row"), findings.alias("findings")).select(
        "row", "findings.*"
    )


def scan(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's `doc_id` and `spans` by running `search` on an index of only these rules' trigrams.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows and null ids each get their
    own result, other columns are ignored, and empty input produces empty output.
    """
    return search(
        _build_segments(docs.select("doc_id", "text"), _get_rule_trigrams(rules)), rules
    ).select("row.doc_id", "spans")


def redact(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    recount: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Redact the secrets that `scan` finds in `text`, preserving all rows and columns.

    In redacted rows, each column in `recount` is recomputed from the new text. Other rows are unchanged.

    Each segment is indexed, searched and discarded in one step, so full rows need not pass through Python.
    """
    queries = [required_trigrams(rule.pattern) for rule in rules]
    findings = make_text_udf(
        partial(_search_segment, tuple(rules), queries, _get_rule_trigrams(rules)),
        _FINDINGS_SCHEMA,
    )("text")
    row, redacted = col("row"), col("redacted")
    for name, derive in {"text": lambda text: text, **(recount or {})}.items():
        row = row.withField(
            name, when(redacted.isNull(), col("row")[name]).otherwise(derive(redacted))
        )
    scanned = docs.select(
        struct("*").alias("row"), findings["redacted"].alias("redacted")
    )
    return scanned.select(row.alias("row")).select("row.*")


def _get_rule_trigrams(rules: Sequence[Rule]) -> list[int]:
    return [
        int.from_bytes(trigram)
        for rule in rules
        for trigram in trigrams_in(required_trigrams(rule.pattern))
    ]


def _matching_row_indices(query: Query) -> Column:
    """Return the indices of the rows in a segment that match the query."""

    def get_postings(trigram: int) -> Column:
        return coalesce(try_element_at("postings", lit(trigram)), F.array())

    return evaluate(query, get_postings, array_intersect, array_union)


def _build_segments(docs: DataFrame, only: list[int] | None) -> DataFrame:
    postings_type = MapType(IntegerType(), ArrayType(IntegerType()))
    schema = (
        StructType()
        .add("rows", ArrayType(docs.schema.toNullable()))
        .add("postings", postings_type)
    )
    return map_texts(docs, partial(_index_segment, only), schema)


def _index_segment(
    only: list[int] | None, texts: list[bytes], batch: pa.RecordBatch
) -> dict:
    trigrams, posting_lists = _build_postings(only, texts)
    return {
        "rows": to_list_array(batch.to_struct_array(), [len(batch)]),
        "postings": pa.MapArray.from_arrays(
            [0, len(trigrams)], trigrams, posting_lists
        ),
    }


def _search_segment(
    rules: Sequence[Rule], queries: list[Query], only: list[int], texts: list[bytes]
) -> dict:
    postings = dict(zip(*(array.to_pylist() for array in _build_postings(only, texts))))
    candidate_mask = np.zeros((len(texts), len(rules)), bool)
    for rule_idx, query in enumerate(queries):
        if query is None:
            candidates = range(len(texts))
        else:
            candidates = evaluate(
                query,
                lambda trigram: set(postings.get(trigram, ())),
                set.intersection,
                set.union,
            )
        candidate_mask[list(candidates), rule_idx] = True
    return _verify(rules, texts, candidate_mask)


def _build_postings(
    only: list[int] | None, texts: list[bytes]
) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct trigrams (restricted to `only`, if given) and the indices of the texts containing each."""
    # Trigrams spanning two texts are harmless: the separator is invalid UTF-8, so no pattern requires it.
    joined = b"\xff".join([b"", *texts, b"\xff"]).lower()
    trigrams = np.ndarray(len(joined) - 3, ">u4", joined, strides=1) & 0xFFFFFF
    offsets = (
        np.arange(len(trigrams))
        if only is None
        else np.flatnonzero(np.isin(trigrams, only, kind="table"))
    )
    doc_indices = np.searchsorted(
        np.cumsum([len(text) + 1 for text in texts]), offsets, "right"
    )
    postings = np.unique(
        trigrams[offsets].astype(np.int64) << 32 | doc_indices, return_counts=True
    )[0]
    keys, lengths = np.unique(postings >> 32, return_counts=True)
    return pa.array(keys, pa.int32()), to_list_array(
        (postings & 0xFFFFFFFF).astype(np.int32), lengths
    )


def _verify_candidates(
    rules: Sequence[Rule], texts: list[bytes], chosen: pa.ListArray
) -> dict:
    return _verify(
        rules,
        texts,
        chosen.flatten().to_numpy(zero_copy_only=False).reshape(len(texts), -1),
    )


def _verify(rules: Sequence[Rule], texts: list[bytes], chosen: np.ndarray) -> dict:
    """Match each text against the rules selected by its row of the `chosen` mask."""
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    all_spans, redacted = [], []
    for text_bytes, rule_mask in zip(texts, chosen):
        text = text_bytes.decode(errors="replace")
        spans = sorted(
            (match.start(), rule_idx, match.end())
            for rule_idx in np.flatnonzero(rule_mask).tolist()
            for match in patterns[rule_idx].finditer(text)
            if len(match[rules[rule_idx].group] or "") >= rules[rule_idx].least_length
        )
        all_spans.append(
            [(rules[rule_idx].kind, start, end) for start, rule_idx, end in spans]
        )
        redacted.append(_redact_spans(text, spans) if spans else None)
    return {"spans": all_spans, "redacted": redacted}


def _redact_spans(text: str, spans: list[tuple[int, int, int]]) -> str:
    parts, cursor = [], 0
    for start, _, end in spans:
        if start >= cursor:
            parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return PLACEHOLDER.join([*parts, text[cursor:]])
