import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    collect_by_doc_id,
    documents,
    numbered,
    generate_text,
    read_sample_column,
)
from turnout.llm import gru
from turnout.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from turnout.llm.queries import document_languages

LABELED_ROWS = [
    (seed, generate_text(100, seed, lang), lang)
    for lang in SYLLABLES
    for seed in range(10)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, LABELED_ROWS), steps=40)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(param.astype(float) for param in gru.Network.untrained(3, 4, rng))
    )
    symbols = rng.integers(5, size=(7, 4))
    labels = np.array([0, 2, 1, 2])
    symbols[4:, 1] = gru.PADDING_ID

    def compute_loss(weights: gru.Network) -> float:
        true_label_probs = gru.predict_label_probabilities(weights, symbols)[
            :, labels, np.arange(4)
        ]
        return -np.log(true_label_probs[symbols != gru.PADDING_ID]).mean()

    for name, gradient in (
        gru.compute_gradients(network, symbols, labels)._asdict().items()
    ):
        delta = rng.normal(0, 1e-6, gradient.shape)
        weights = getattr(network, name)
        plus, minus = (
            network._replace(**{name: weights + step}) for step in (delta, -delta)
        )
        assert (compute_loss(plus) - compute_loss(minus)) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_prediction_uses_bidirectional_context():
    network = gru.Network.untrained(2, 8, np.random.default_rng(0))
    symbols = np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    baseline, left_changed, right_changed = gru.predict_label_probabilities(
        network, symbols
    )[1, 0]
    assert baseline != left_changed and baseline != right_changed


def test_identifies_language_of_unseen_texts(hostile_spark, model):
    texts = [
        generate_text(size, 99, lang) for lang in SYLLABLES for size in (3, 40, 5000)
    ]
    predictions_df = identify_languages(numbered(hostile_spark, texts), model)
    assert collect_by_doc_id(predictions_df, "lang_pred") == [
        lang for lang in SYLLABLES for _ in range(3)
    ]


def test_mixed_language_scores_are_proportional_to_byte_counts(model):
    ka_text = generate_text(3000, 1, "ka")
    lo_text = generate_text(9000, 2, "lo")
    lo_fraction = len(lo_text.encode()) / len((ka_text + lo_text).encode())
    (scores,) = model.probabilities(pa.array([ka_text + lo_text]))
    assert scores == pytest.approx([1 - lo_fraction, lo_fraction, 0], abs=0.05)


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    mixed_text = " ".join(
        generate_text(size, 1, lang) for lang, size in zip(SYLLABLES, (110, 100, 60))
    )
    df = numbered(
        spark,
        [
            None,
            "",
            "12 + 34",
            "😀",
            mixed_text,
            generate_text(30, 1),
            generate_text(30, 1, "ka"),
        ],
    )
    predictions_df = identify_languages(df, model).where("doc_id < 4")
    assert {(row.lang_pred, row.score) for row in predictions_df.collect()} == {
        ("und", 0)
    }
    assert collect_by_doc_id(filter_by_language(df, model), "doc_id") == [5, 6]
    assert collect_by_doc_id(
        filter_by_language(df, model, wanted=["ka", "und"]), "doc_id"
    ) == [6]


def test_training_depends_only_on_texts_and_labels(hostile_spark, model):
    equivalent_rows = [
        (None, text, lang, "elsewhere") for _, text, lang in reversed(LABELED_ROWS)
    ]
    ignored_rows = [(1, generate_text(50, 1), None), (2, None, "xx"), (3, "123", "yy")]
    retrained = fit_language_model(
        documents(hostile_spark, equivalent_rows + ignored_rows), steps=40
    )
    assert retrained.languages == model.languages == ("ka", "lo", "zh")
    assert all(map(np.array_equal, retrained.network, model.network))


def test_model_trained_without_labels_predicts_undetermined(spark):
    unlabeled_df = documents(spark, [(1, generate_text(20, 1), None)])
    predictions_df = identify_languages(unlabeled_df, fit_language_model(unlabeled_df))
    assert collect_by_doc_id(predictions_df, "lang_pred") == ["und"]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = read_sample_column(sample_dir, "documents", "lang")
    rows = document_languages(spark, sample_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
