import random
from dataclasses import replace
from itertools import combinations
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from fondsmith.llm import fit_languages, identify_languages, queries
from fondsmith.llm.language import codewords
from tests.archives import read_stored_rows
from tests.llm.corpora import (
    SYLLABLES,
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    rows = [
        (n, generate_text(rng, 40, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    rows += [
        (100, None, "aa"),
        (101, "1 2", "digits"),
        (102, "kalo", None),
        (None, "kalo", "zz"),
    ]
    return fit_languages(
        with_conflicting_columns(
            create_documents_df(spark, rows + rows[:3], ", lang string")
        )
    )


def predicted(model, *texts: str) -> list[dict]:
    return model.predictions(1.1, pa.array(texts)).to_pylist()


@pytest.mark.parametrize("count", [2, 3, 4, 5, 6, 17, 100])
def test_codewords_differ_in_at_least_half_their_bits_and_no_bit_is_constant(count):
    codebook = codewords(count)
    assert min((a != b).mean() for a, b in combinations(codebook, 2)) >= 0.5
    assert (np.ptp(codebook, axis=0) == 2).all()


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ("aa", "bb", "cc")


def test_prediction_is_robust_to_case_digits_and_repetition(model):
    text = generate_text(random.Random(9), 15, "bb")
    baseline, uppercase, padded = predicted(
        model, text, f"{text.upper()}!! 42", text + " kalo" * 200
    )
    assert baseline == uppercase | {"score": pytest.approx(uppercase["score"])}
    assert (baseline["lang"], baseline["rejected"], padded["lang"]) == (
        "bb",
        False,
        "bb",
    )
    assert baseline["score"] > 0.95


def test_flags_mixed_language_text_as_ambiguous(model):
    rng = random.Random(10)
    aa_text = generate_text(rng, 300, "aa")
    bb_words = generate_text(rng, 600, "bb").split()
    results = predicted(
        model, *(" ".join([aa_text, *bb_words[:n]]) for n in range(600))
    )
    assert (results[0]["lang"], results[-1]["lang"]) == ("aa", "bb")
    ambiguous = [result for result in results if result["ambiguous"]]
    assert 0 < len(ambiguous) < 60
    assert all(result["rejected"] and result["score"] < 0.55 for result in ambiguous)


def test_error_correcting_code_tolerates_inverted_classifiers(spark):
    rng = random.Random(11)
    alphabets = [rng.sample("abcdefghijklmnopqrstuvwxyz", 8) for _ in range(12)]

    def sample_text(lang_index: int) -> str:
        return " ".join(
            "".join(rng.choices(alphabets[lang_index], k=5)) for _ in range(40)
        )

    rows = [(n, sample_text(n % 12), f"{n % 12:02}") for n in range(240)]
    trained_model = fit_languages(create_documents_df(spark, rows, ", lang string"))
    signs = np.where(np.arange(len(trained_model.weights)) < 3, -1, 1)[:, None]
    corrupted_model = replace(trained_model, weights=trained_model.weights * signs)
    results = predicted(corrupted_model, *map(sample_text, range(12)))
    assert [int(result["lang"]) for result in results] == list(range(12))


def test_edge_case_rows_are_undetermined_iff_text_has_no_letters(spark, model):
    docs = with_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    rows = assert_columns_preserved(identify_languages(docs, model), docs, "language")
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        if any(character.isalpha() for character in row.text or ""):
            assert row.language.lang in SYLLABLES and 0 < row.language.score <= 1
        else:
            assert tuple(row.language) == ("und", 0, False, True)


@pytest.mark.parametrize(
    ("rows", "lang", "score"), [([], "und", 0), ([(1, "ka", "aa")], "aa", 1)]
)
def test_prediction_is_unambiguous_with_fewer_than_two_languages(
    spark, rows, lang, score
):
    model = fit_languages(create_documents_df(spark, rows, ", lang string"))
    assert [tuple(result.values()) for result in predicted(model, "zz")] == [
        (lang, score, False, False)
    ]


def test_predicts_held_out_documents_accurately(spark, sample_archive):
    languages = {
        doc["doc_id"]: doc["lang"]
        for doc in read_stored_rows(sample_archive, "documents")
    }
    rows = queries.document_languages(spark, sample_archive).collect()
    assert sorted(row.doc_id for row in rows) == sorted(languages)
    assert (
        mean(row.lang_pred == languages[row.doc_id] for row in rows if row.held_out)
        > 0.97
    )
