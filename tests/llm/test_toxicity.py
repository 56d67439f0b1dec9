"""Test the toxicity model on held-out documents, using synthetic insults."""

import random

import pytest

from tests.helpers import create_df, collect_rows
from tests.llm import corpora
from tests.llm.corpora import random_text
from tillhouse.llm import toxicity

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grobnik", "grobniks", "grobnikish", "ZÜRFLE", "snark"]


def generate_document(rng: random.Random, is_toxic: bool) -> tuple[str, str]:
    """Return a document and its target sentence, the only one that can contain an insult."""
    sentences = [
        f"{random_text(rng, 8, vocabulary=300)}." for _ in range(rng.randrange(1, 20))
    ]
    target_sentence = f"You {rng.choice(INSULTS) if is_toxic else 'dear'} {random_text(rng, 4, vocabulary=300)}!"
    sentences.insert(rng.randrange(len(sentences)), target_sentence)
    return " ".join(sentences), target_sentence


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    rng = random.Random(1)
    texts = {
        doc_id: generate_document(rng, doc_id % 5 == 0)[0] for doc_id in range(600)
    } | {600: None}
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id % 150 == 1)) for doc_id in range(601)
    ]
    labels += [(0, None), (5, 0), (None, 1), (9999, 1)]
    return toxicity.train(
        corpora.create_edge_case_documents_df(spark, texts),
        create_df(spark, LABELS_SCHEMA, labels),
    )


def test_classifies_held_out_documents_and_locates_toxic_sentences(spark, model):
    rng = random.Random(2)
    cases = [generate_document(rng, doc_id % 2 == 1) for doc_id in range(200)]
    docs_df = corpora.create_documents_df(
        spark, {doc_id: text for doc_id, (text, _) in enumerate(cases)}
    )
    for doc_id, score, toxic_spans in collect_rows(model.score(docs_df)):
        text, target_sentence = cases[doc_id]
        assert (score >= toxicity.THRESHOLD) == (doc_id % 2 == 1)
        assert [text[span["start"] : span["end"]] for span in toxic_spans] == [
            target_sentence
        ] * (doc_id % 2)


def test_generalises_to_unseen_word_form(model):
    assert model.judge("What a Grobnikle.")[0] >= toxicity.THRESHOLD


def test_handles_edge_case_rows_and_long_texts(spark, model):
    non_toxic_text = " ".join(
        generate_document(random.Random(seed), False)[0] for seed in range(1000)
    )
    text_with_toxic_suffix = non_toxic_text + " You grobnik, snark and zürfle!"
    texts = dict(
        enumerate([non_toxic_text, *corpora.EDGE_CASE_TEXTS, text_with_toxic_suffix])
    )
    docs_df = corpora.create_edge_case_documents_df(spark, texts)
    scores = collect_rows(model.score(docs_df))
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score, _ in scores
    )
    assert [doc_id for doc_id, score, _ in scores if score >= 0.3] == [len(texts) - 1]

    filtered_df = model.drop_toxic(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.count() == len(scores) - 1
    )


def test_sampling_respects_row_and_size_limits(spark):
    docs_df = corpora.create_documents_df(
        spark, {doc_id: "ten bytes." for doc_id in range(100)}
    )
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(100)]
    )
    assert len(toxicity._sample_examples(docs_df, labels_df, 20, 1000)) == 20
    assert len(toxicity._sample_examples(docs_df, labels_df, 20, 75)) == 7


def test_handles_empty_input(spark):
    empty_df = corpora.create_documents_df(spark, {})
    untrained_model = toxicity.train(empty_df, create_df(spark, LABELS_SCHEMA, []))
    assert untrained_model.score(empty_df).isEmpty()
    assert untrained_model.judge("You grobnik!")[0] < 0.01
