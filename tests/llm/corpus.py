"""Helpers for building small test corpora. All texts, labels and credentials in these tests are synthetic."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq

# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMNS = (
    "row rows key count score label word bucket position shard slot draw identity fingerprint first length offset "
    "piece start ids seed id words spans redacted postings col pos result kept content matches held_out"
).split()

_SCHEMAS = {
    "documents": [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ],
    "labels": [("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())],
    "benchmark": [("item_id", pa.int64()), ("text", pa.string())],
}
_SYLLABLES = {
    "aa": "ka lo mi ten ru sha pe ni",
    "bb": "zö gru wä fen dü bra xe qui",
    "cc": "да но ле ми ра ту жи ко",
}


def random_text(rng, num_words, lang="aa"):
    """Generate `num_words` random words of one to three syllables in a synthetic language."""
    syllables = _SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_document(doc_id, text, lang="aa", source="web"):
    return doc_id, text, lang, source


def edge_case_documents():
    """Return documents covering nulls in every column, blank, short and very long texts, ties and a duplicate row.

    IDs start at 9000, except for one null ID and one minimum int64 ID.
    """
    rng = random.Random(9)
    duplicate_text = random_text(rng, 40)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "ka",
        "12 34",
        "KA Lo",
        "ka lo É 🙂 漢字 x\x00y",
        duplicate_text,
        duplicate_text,
    ]
    return [
        *(make_document(9000 + i, text) for i, text in enumerate(texts)),
        make_document(9008, duplicate_text),
        make_document(9020, random_text(rng, 200_000)),
        make_document(9021, "lo" * 3000),
        make_document(9022, random_text(rng, 30), None, None),
        make_document(None, random_text(rng, 30)),
        make_document(-(2**63), random_text(rng, 30)),
    ]


def write_corpus(output_dir, documents=(), labels=(), benchmark=()):
    """Write the three corpus tables as Parquet, adding `n_chars` and `CONFLICTING_COLUMNS` to the documents."""
    for name, rows in {
        "documents": documents,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        schema = pa.schema(_SCHEMAS[name])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        if name == "documents":
            lengths = [None if row[1] is None else len(row[1]) for row in rows]
            table = table.append_column("n_chars", pa.array(lengths, pa.int64()))
            for column in CONFLICTING_COLUMNS:
                table = table.append_column(
                    column, pa.array([column] * len(rows), pa.string())
                )
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def in_fold(doc_id, fold, num_folds):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == fold


def split_words(text):
    """Split text into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def lower_ascii(text):
    return (text or "").encode().lower().decode()
