import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    Writer,
    collect_by_doc_id,
    make_corpus_df,
)
from tollhouse.llm import letter_grams
from tollhouse.llm.language_id import identify_languages, train_classifier


def make_labelled_corpus(spark, languages, seed=0):
    generator = Writer(seed)
    texts = {
        doc_id: generator.text(generator.randint(8, 60), language)
        for doc_id, language in enumerate(languages)
    }
    return make_corpus_df(spark, texts, lang=languages)


@pytest.fixture(scope="module")
def classifier(spark):
    return train_classifier(
        make_labelled_corpus(spark, [*SYLLABLES, "en", "en"] * 60), rows_per_language=50
    )


def test_classifies_by_family_then_by_language(spark, classifier):
    assert [family_model.names for family_model in classifier.within.values()] == [
        ("en", "nl"),
        ("es", "fr"),
    ]
    holdout_df = identify_languages(
        make_labelled_corpus(spark, list(SYLLABLES) * 100, seed=1), classifier
    )
    predictions = collect_by_doc_id(
        holdout_df, "lang", "lang_pred", "score", "rejected"
    ).values()
    assert (
        sum(
            label == predicted and not rejected
            for label, predicted, _, rejected in predictions
        )
        >= 396
    )
    assert all(0 <= score <= 1 for _, _, score, _ in predictions)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, classifier
):
    generator = Writer(2)
    texts = dict(enumerate(EDGE_CASE_TEXTS)) | {
        99: f"{generator.text(5000, 'en')} {generator.text(200_000, 'es').upper()}"
    }
    actual = collect_by_doc_id(
        identify_languages(make_corpus_df(spark, texts), classifier),
        "lang_pred",
        "score",
        "rejected",
    )
    assert actual[99][0] == "es"
    for doc_id, text in texts.items():
        if any(map(str.isalpha, text or "")):
            assert actual[doc_id][0] in SYLLABLES
        else:
            assert actual[doc_id] == ("und", 0, True)


@pytest.mark.parametrize(
    ("label", "expected"), [(None, ("und", 0, False)), ("xx", ("xx", 1, False))]
)
def test_classifier_handles_zero_or_one_label(spark, label, expected):
    docs = make_corpus_df(spark, {1: "some words", 2: "123"}, lang=[label, "fr"])
    actual = collect_by_doc_id(
        identify_languages(docs, train_classifier(docs)),
        "lang_pred",
        "score",
        "rejected",
    )
    assert actual == {1: expected, 2: ("und", 0, True)}


def test_classifier_learns_rarest_of_over_100_labels(spark):
    # Each synthetic language uses a single, unique character.
    text_by_language = {f"l{i:03d}": chr(0x4E00 + i) * 9 for i in range(102)}
    labels = [*text_by_language, *list(text_by_language)[:100]]
    docs = make_corpus_df(
        spark, dict(enumerate(map(text_by_language.get, labels))), lang=labels
    )
    classifier = train_classifier(
        docs, families={f"f{i}": list(text_by_language)[i::10] for i in range(10)}
    )
    assert {
        name
        for family_model in classifier.within.values()
        for name in family_model.names
    } == text_by_language.keys()
    rare_predictions = identify_languages(docs.filter("lang >= 'l100'"), classifier)
    assert collect_by_doc_id(rare_predictions, "lang_pred") == {
        100: "l100",
        101: "l101",
    }


def test_features_are_independent_of_batching_and_slice_boundaries(monkeypatch):
    texts = ["ab", "Çà et là, 3 fois", None, "x" * 30]
    unbatched_features = np.vstack(
        [next(letter_grams.features(pa.array([text], pa.string()))) for text in texts]
    )
    assert np.array_equal(
        np.vstack(list(letter_grams.features(pa.array(texts)))), unbatched_features
    )
    monkeypatch.setattr(letter_grams, "SLICE_BYTES", 7)
    assert np.array_equal(
        np.vstack(list(letter_grams.features(pa.array(texts)))), unbatched_features
    )
