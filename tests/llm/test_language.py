from zlib import crc32

import numpy as np
import pytest

from contactloom.llm import queries
from contactloom.llm.language import (
    WINDOW_BYTES,
    Weights,
    compute_gradients,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpora import (
    collect_by_id,
    with_conflicting_columns,
    make_documents,
    make_edge_case_rows,
    generate_text,
)

# Synthetic languages: two use the same letters in a different order, and one uses Cyrillic.
SYLLABLES = {
    "ka": ("kal", "mir", "tos"),
    "la": ("lak", "rim", "sot"),
    "ru": ("да", "нет", "мир"),
}


def make_labelled_rows():
    rows = [
        (generate_text(n, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(20)
    ]
    rows += [(None, "xx"), ("123", "yy"), ("unlabelled", None)]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_conflicting_columns(make_documents(spark, make_labelled_rows(), "lang")),
        steps=100,
    )


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    weights = Weights(*(rng.normal(0, 0.3, array.shape) for array in model.weights))
    windows = rng.integers(256, size=(3, WINDOW_BYTES))
    labels = np.arange(3)
    ngrams = np.lib.stride_tricks.sliding_window_view(windows.T, 4, axis=0)

    def compute_loss(params):
        probabilities = params.classify(params.convolve(ngrams).max(axis=0))[1]
        return -np.log(probabilities[labels, labels]).mean()

    for name, array, gradient in zip(
        Weights._fields, weights, compute_gradients(weights, windows, labels)
    ):
        step = rng.normal(0, 1e-7, array.shape)
        loss_delta = compute_loss(
            weights._replace(**{name: array + step})
        ) - compute_loss(weights)
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_training_ignores_row_order_and_invalid_rows(spark, model):
    retrained = train_language_model(
        make_documents(spark, make_labelled_rows()[::-1], "lang"), steps=100
    )
    assert retrained.languages == model.languages == tuple(SYLLABLES)
    assert all(map(np.array_equal, retrained.weights, model.weights))


def test_predicts_from_full_text_and_marks_non_alphabetic_text_undetermined(
    spark, model
):
    mostly_la_text = f"{generate_text(0, 2_000, SYLLABLES['ka'])} {generate_text(0, 20_000, SYLLABLES['la'])}"
    rows = [
        *make_edge_case_rows(),
        (100, mostly_la_text),
        (None, generate_text("new", 4, SYLLABLES["ru"])),
    ]
    actual = collect_by_id(
        identify_languages(
            with_conflicting_columns(make_documents(spark, rows), "score"), model
        )
    )
    assert (actual[100].lang_pred, actual[None].lang_pred) == ("la", "ru")
    for doc_id, text in rows:
        assert (actual[doc_id].lang_pred != "und") == any(map(str.isalpha, text or ""))
        assert 0 <= actual[doc_id].score <= 1


def test_filters_out_mixed_language_and_non_alphabetic_documents(spark, model):
    monolingual_text = generate_text("clean", 30, SYLLABLES["ka"])
    mixed_text = " ".join(
        generate_text("mixed", 300, syllables) for syllables in SYLLABLES.values()
    )
    rows = [
        (1, monolingual_text),
        (1, monolingual_text),
        (2, mixed_text),
        (3, "404"),
        (4, None),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "score")
    assert filter_by_language_score(docs, model).collect() == docs.collect()[:2]


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train_language_model(make_documents(spark, [], "lang"))
    actual = identify_languages(
        make_documents(spark, [(1, "words")]), empty_model
    ).collect()
    assert actual == [(1, "words", "und", 0.0)]
    assert identify_languages(make_documents(spark, []), empty_model).collect() == []


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    actual = collect_by_id(queries.language_id(spark, sample_dir))
    assert all(
        row.held_out == (crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in actual.items()
    )
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    is_correct = [
        actual[d.doc_id].lang_pred == d.lang for d in docs if actual[d.doc_id].held_out
    ]
    assert np.mean(is_correct) >= 0.98
