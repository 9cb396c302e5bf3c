import zlib
from collections import Counter

import numpy as np
import pytest

from starmart.llm.language import identify_languages, train_language_model
from starmart.llm.queries import document_languages
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    random_words,
    read_stored_rows,
    table,
    text_of,
)

SYLLABLES = {
    "aa": "ka lo mi né su ta",
    "bb": "sch ung ei ber zü st",
    "cc": "да ро ми же ну ст",
}


def generate_text(lang, length, seed=100):
    return text_of(random_words(seed, length, SYLLABLES[lang]))


def make_labelled_df(spark, rows):
    return table(spark, rows, "lang string, text string")


TRAINING_SAMPLES = [
    (lang, generate_text(lang, 200, seed)) for lang in SYLLABLES for seed in range(5)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_labelled_df(spark, TRAINING_SAMPLES))


def test_classifies_held_out_sample_documents_accurately(spark, sample):
    predictions = collect_by_id(document_languages(spark, sample))
    docs = read_stored_rows(sample, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1]
    assert len(predictions) == len(docs) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == {
        doc["doc_id"] for doc in held_out
    }
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        > 0.98
    )


def test_reports_language_shares_and_ignores_single_foreign_word(spark, model):
    mixtures = [
        {"aa": 100},
        {"aa": 70, "bb": 30},
        {"cc": 50, "aa": 30, "bb": 20},
        {"bb": 1},
    ]
    texts = [
        " ".join(generate_text(*segment) for segment in mixture.items())
        for mixture in mixtures
    ]
    texts.append(f"{generate_text('bb', 99)} {generate_text('cc', 1)}")
    predictions = collect_by_id(
        identify_languages(make_documents_df(spark, list(enumerate(texts))), model)
    )
    for n, mixture in enumerate([*mixtures, {"bb": 100}]):
        expected_shares = {
            lang: word_count / sum(mixture.values())
            for lang, word_count in mixture.items()
        }
        assert dict(predictions[n].languages) == pytest.approx(
            expected_shares, abs=0.02
        )
        assert (predictions[n].lang_pred, predictions[n].score) == predictions[
            n
        ].languages[0]
        assert predictions[n].lang_pred == next(iter(mixture))


def test_handles_edge_case_rows(spark, model):
    long_text = f"{generate_text('aa', 50_000)} {generate_text('bb', 150_000)}"
    non_alphabetic_texts = [None, "", " 12 + 3! ", "™ ½ 😀 \N{COMBINING ACUTE ACCENT}"]
    rows = [
        *enumerate(non_alphabetic_texts),
        (5, long_text),
        (None, generate_text("cc", 9)),
        *[(6, generate_text("aa", 9))] * 2,
    ]
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    expected = [(n, "und", 0) for n in range(4)]
    expected += [(5, "bb", 0.75), (None, "cc", 1), (6, "aa", 1), (6, "aa", 1)]
    assert Counter((*row[:2], round(row.score, 2)) for row in predictions) == Counter(
        expected
    )


def test_predicts_a_known_language_for_unseen_script(spark, model):
    assert (
        identify_languages(make_documents_df(spark, [(1, "字")]), model)
        .first()
        .lang_pred
        in SYLLABLES
    )


def test_training_ignores_rows_without_label_or_letters(spark, model):
    noisy_model = train_language_model(
        make_labelled_df(
            spark, [*TRAINING_SAMPLES, (None, "word"), ("dd", None), ("ee", "42")]
        )
    )
    assert noisy_model.languages == model.languages
    assert np.array_equal(noisy_model.log_probabilities, model.log_probabilities)


def test_breaks_ties_alphabetically(spark):
    tied_model = train_language_model(
        make_labelled_df(spark, [("zz", "same words"), ("yy", "same words")])
    )
    assert identify_languages(
        make_documents_df(spark, [(1, "same")]), tied_model
    ).first()[1:3] == ("yy", 1.0)


def test_empty_tables(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    empty_model = train_language_model(make_labelled_df(spark, []))
    assert (
        identify_languages(make_documents_df(spark, [(1, "word")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
