from random import Random

import pytest

from quaywatch.llm.toxicity import ToxicityModel, score, train
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
    words,
)

# Synthetic test data: nonsense words used as placeholders for insults.
INSULTS = ("grobble", "snarfish", "blixt")
LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


def generate_toxic_sentence(rng):
    return (
        " ".join([*words(rng, 3), rng.choice(INSULTS), *words(rng, 2)]).capitalize()
        + "!"
    )


@pytest.fixture(scope="module")
def corpus():
    """Return (text, toxic sentence) pairs. Every fifth text is toxic; for the rest, the sentence is empty."""
    rng = Random(11)
    toxic_sentences = [
        generate_toxic_sentence(rng) if index % 5 == 0 else "" for index in range(600)
    ]
    return [
        (
            f"{generate_text(rng, rng.randint(1, 9))} {sentence} {generate_text(rng, 3)}",
            sentence,
        )
        for sentence in toxic_sentences
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [
        (doc_id, int(bool(toxic_sentence)))
        for doc_id, (_, toxic_sentence) in enumerate(corpus[:400])
    ]
    edge_case_labels = [(None, 1), (1, None), (0, 0), (5, 1), (600, 0), (9999, 1)]
    docs = documents(
        spark, [*(text for text, _ in corpus), None], (0, corpus[0][0]), (None, "blixt")
    )
    return train(
        add_conflicting_columns(docs, "toxic"),
        add_conflicting_columns(
            table(spark, LABEL_SCHEMA, labels + edge_case_labels), "text"
        ),
        350,
    )


def test_model_trained_on_document_labels_finds_toxic_sentences_in_unseen_texts(
    spark, corpus, model
):
    rows = (
        score(documents(spark, [text for text, _ in corpus[400:]]), model)
        .orderBy("doc_id")
        .collect()
    )
    for row, (text, toxic_sentence) in zip(rows, corpus[400:], strict=True):
        assert row.predicted == bool(toxic_sentence)
        assert "".join(span.sentence for span in row.offending) == toxic_sentence
        assert all(
            text.encode()[span.start : span.end].decode() == toxic_sentence
            for span in row.offending
        )


def test_learns_only_longest_stem_per_word(spark, model):
    assert set(model.cues) == {"grobble*", "snarfis*", "blixt*"}
    assert (
        score(documents(spark, ["Grocers blink at snacks."]), model).first().predicted
        == 0
    )


def test_long_documents_cause_no_false_positives_or_negatives(spark, model):
    long_text = generate_text(Random(12), 20_000)
    rows = (
        score(documents(spark, [long_text, f"{long_text} “SNARFISH”"]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in rows] == [0, 1]


def test_sentence_scores_combine_by_noisy_or(spark):
    half_probability_model = ToxicityModel({"blixt": (10.0, 0.0)}, leak=-50.0)
    rows = (
        score(
            documents(spark, ["Blixt blixt.", "Blixt. Fine.\nblixt"]),
            half_probability_model,
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(round(row.score, 9), row.predicted) for row in rows] == [
        (0.5, 0),
        (0.75, 1),
    ]


def test_edge_case_texts_and_duplicate_ids_get_low_scores(spark, model):
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS, (3, "one"), (None, "x")),
        "score predicted other",
    )
    rows = score(docs, model).collect()
    assert [
        (0 <= row.score < 0.1, row.predicted, row.offending, row.other) for row in rows
    ] == [(True, 0, [], "clash")] * 10
    assert score(documents(spark, []), model).collect() == []


def test_model_trained_without_labels_predicts_non_toxic(spark):
    empty_model = train(documents(spark, []), table(spark, LABEL_SCHEMA, []))
    assert score(documents(spark, ["blixt"]), empty_model).first().predicted == 0


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    assert ToxicityModel.load(spark, str(tmp_path / "model")) == model
