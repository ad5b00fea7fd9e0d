"""Tests for grammar-based clause scoring and learning new terms from labels. The abusive sentences are synthetic."""

import random

from forecourt.llm import queries, toxicity
from tests.llm.corpus import (
    make_document,
    in_fold,
    edge_case_documents,
    random_text,
    write_corpus,
)
from tests.support import assert_same_rows

PATTERN_CASES = {
    "You are an idiot.": ("insult+aimed", True),
    "Du bist ein Trottel": ("insult+aimed", True),
    "I will kill you!": ("threat+intended", True),
    "You are not an idiot.": ("insult+aimed+negated", False),
    "I won't hurt you.": ("threat+negated", False),
    "That was a stupid mistake.": ("insult", False),
    "The witness said you are an idiot.": ("insult+aimed+reported", False),
    'The note read "Go away. I will kill you."': ("threat+intended+reported", False),
    'An open " quote\nYou moron': ("insult+aimed", True),
    "It is not late. You moron.": ("insult+aimed", True),
}
NON_TOXIC_TEXTS = ["We will kill the process.", "Kill it. You can restart it."]
NEW_INSULTS = ["zorgle", "blänk", "фырк"]


def test_clauses_are_scored_by_full_pattern(spark):
    docs = spark.createDataFrame(
        list(enumerate([*PATTERN_CASES, *NON_TOXIC_TEXTS])), "doc_id long, text string"
    )
    clauses = toxicity.score_clauses(docs).selectExpr(
        "doc_id", "array_join(patterns, ' ')", "score >= 0.3"
    )
    assert_same_rows(
        clauses,
        [(doc_id, *outcome) for doc_id, outcome in enumerate(PATTERN_CASES.values())],
    )
    expected_labels = [is_toxic for _, is_toxic in PATTERN_CASES.values()] + [
        False
    ] * len(NON_TOXIC_TEXTS)
    assert_same_rows(
        toxicity.score(docs).selectExpr("doc_id", "score >= 0.3"),
        enumerate(expected_labels),
    )


def test_clause_offsets_are_in_code_points(spark):
    text = "Café 🙂 is open. You stupid clown! Bye."
    docs = spark.createDataFrame([(1, "é"), (2, text)], "doc_id long, text string")
    (clause,) = toxicity.score_clauses(docs.coalesce(1)).collect()
    assert text[clause.start : clause.end] == "You stupid clown!"
    assert clause.patterns == ["insult+aimed", "insult+piled+aimed"]


def test_learns_new_insults_from_training_fold_only(spark, tmp_path):
    rng = random.Random(0)
    rows, labels, toxic_ids = (
        edge_case_documents(),
        [(9000, None, 0), (9008, 1, 0), (9003, 1, None), (None, 1, 1)],
        set(),
    )
    shared_words = random_text(rng, 30).split()
    for doc_id in range(600):
        words = (
            [*shared_words[:15], "innocent", *shared_words[15:]]
            if doc_id < 100
            else random_text(rng, 60).split()
        )
        if doc_id < 100 or doc_id % 6 == 0:
            toxic_ids.add(doc_id)
            words.insert(rng.randrange(10), rng.choice(NEW_INSULTS))
        rows.append(make_document(doc_id, " ".join(words)))
        # Invert the held-out labels so that leakage into training fails the test.
        labels.append((doc_id, 1, int((doc_id in toxic_ids) != in_fold(doc_id, 2, 4))))
    rows += [
        make_document(700, "ka innocent lo"),
        make_document(701, f"{random_text(rng, 200_000)} zorgle"),
    ]

    scores = queries.toxicity_scores(spark, write_corpus(tmp_path, rows, labels))
    expected = [
        (row[0], in_fold(row[0], 2, 4), int(row[0] in toxic_ids | {701}), True)
        for row in rows
    ]
    assert_same_rows(
        scores.selectExpr("doc_id", "held_out", "predicted", "score BETWEEN 0 AND 1"),
        expected,
    )


def test_recall_and_false_positive_rate_on_held_out_sample(spark, sample_root):
    data_dir = f"{sample_root}/sf0.1"
    labelled = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.015


def test_punctuation_and_speaker_determine_cue_scope(spark):
    # Synthetic sentences mapped to whether they are toxic.
    sentences = {
        "No, you are an idiot.": True,
        "You, sir, are an idiot.": True,
        "You are not stupid, ugly or dumb.": False,
        "It will hurt, you know.": False,
        "I will, one day, hurt you.": True,
        "I said you are an idiot.": True,
        "I was told you are an idiot.": False,
        "A neighbour said: you are an idiot.": False,
    }
    docs = spark.createDataFrame(list(enumerate(sentences)), "doc_id long, text string")
    predictions = dict(
        toxicity.score(docs)
        .selectExpr("doc_id", f"score >= {queries.TOXICITY_THRESHOLD}")
        .collect()
    )
    assert {
        sentence: predictions[doc_id] for doc_id, sentence in enumerate(sentences)
    } == sentences
