import numpy as np
import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import create_df
from wardflow.llm.language import identify_languages, fit_language_profiles

# Synthetic training sentences.
LABELLED_TEXTS = [
    (
        "the weather was cold and the children stayed in the house with their mother",
        "en",
    ),
    ("there is nothing that they would rather do than walk through the woods", "en"),
    ("das Wetter war schlecht und die Kinder blieben mit ihrer Mutter zu Hause", "de"),
    ("sie möchten nichts lieber als durch die schönen Wälder spazieren gehen", "de"),
    ("погода была холодная и дети остались дома со своей матерью", "ru"),
    ("ignored for want of a label", None),
    (None, "fr"),
    ("123", "fr"),
]


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_language_profiles(
        create_df(spark, LABELLED_TEXTS, "text string, lang string")
    )


def test_profiles_are_independent_of_partitioning(spark, profiles):
    refitted = fit_language_profiles(
        create_df(spark, LABELLED_TEXTS, "text string, lang string").repartition(5)
    )
    assert profiles.languages == refitted.languages == ("de", "en", "ru")
    assert np.array_equal(profiles.prototypes, refitted.prototypes)


def test_classifies_full_text_and_marks_texts_without_letters_undetermined(
    spark, profiles
):
    expected = {
        "THEY walked, with the other children!": "en",
        "die Kinder gehen durch das Haus": "de",
        "дети были дома": "ru",
        "the woods " * 1000 + "die schönen Kinder " * 80_000: "de",
        None: "und",
        "": "und",
        "42 ... 🙂": "und",
    }
    rows = [*enumerate(expected), (None, "дети были дома"), (2, "дети были дома")]
    predictions = identify_languages(
        with_conflicting_columns(create_texts_df(spark, rows)), profiles
    )
    result = predictions.collect()
    assert len(result) == len(rows)
    assert all(row.lang_pred == expected[row.text] for row in result)
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.lang_pred == "und")
        for row in result
    )
    assert_conflicting_columns_preserved(predictions)


def test_score_is_cosine_similarity_sensitive_to_letter_order(spark):
    profiles = fit_language_profiles(
        create_df(
            spark, [("abcdefgh", "y"), ("abcdefgh", "x")], "text string, lang string"
        )
    )
    predictions = identify_languages(
        create_texts_df(spark, enumerate(["1. Abcdefgh!", "hgfedcba"])), profiles
    )
    same_order, reversed_order = predictions.orderBy("doc_id").collect()
    assert (same_order.lang_pred, same_order.score) == ("x", pytest.approx(1))
    assert reversed_order.score < 0.1


def test_language_is_undetermined_without_labels(spark):
    empty_profiles = fit_language_profiles(
        create_df(spark, [], "text string, lang string")
    )
    documents = create_texts_df(spark, [(1, "some words")])
    assert identify_languages(documents, empty_profiles).first()[2:] == ("und", 0.0)
    assert identify_languages(documents.limit(0), empty_profiles).collect() == []
