import re
from collections import Counter

import pytest

from cartlake.llm import language_id
from tests.llm.support import collect_by_id, documents, prose

SYLLABLES = {
    "aa": "ka lo mi ren tus",
    "bb": "sch ung ber ö keit",
    "cc": "да ни ко сть ра",
}


def training_rows():
    languages = [*SYLLABLES] * 4
    return [
        (n, prose(n, 60, SYLLABLES[lang]), lang) for n, lang in enumerate(languages)
    ]


def reference_profile(texts, size):
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", " ".join(texts).lower()):
        padded = f" {word} "
        counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def test_scores_match_out_of_place_distance(spark):
    rows = training_rows()
    expected_profiles = {
        lang: reference_profile([text for _, text, label in rows if label == lang], 50)
        for lang in SYLLABLES
    }
    texts = [prose(99, 15, syllables) for syllables in SYLLABLES.values()] + [
        "KALO, 42 mi!",
        "ö",
    ]
    profiles = language_id.learn_profiles(documents(spark, rows), size=50)
    actual = collect_by_id(
        language_id.identify_languages(documents(spark, enumerate(texts)), profiles, 30)
    )
    assert [actual[n].lang_pred for n in range(5)] == ["aa", "bb", "cc", "aa", "bb"]
    for doc_id, text in enumerate(texts):
        doc_profile, lang_profile = (
            reference_profile([text], 30),
            expected_profiles[actual[doc_id].lang_pred],
        )
        distance = sum(
            abs(lang_profile.index(g) - i) if g in lang_profile else 50
            for i, g in enumerate(doc_profile)
        )
        assert actual[doc_id].score == pytest.approx(
            1 - distance / (50 * len(doc_profile))
        )


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(spark):
    unusable_rows = [(50, "世界 世界", None), (51, None, "aa"), (52, "123", "dd")]
    profiles = language_id.learn_profiles(
        documents(spark, training_rows() + unusable_rows)
    )
    docs = documents(spark, enumerate([None, "", "12 ?! ́ 😀", "世界"]))
    actual = collect_by_id(language_id.identify_languages(docs, profiles))
    assert [actual[n][1:] for n in range(4)] == [("und", 0)] * 3 + [("aa", 0)]


def test_language_is_undetermined_without_training_data(spark):
    profiles = language_id.learn_profiles(documents(spark, []))
    actual_df = language_id.identify_languages(
        documents(spark, [(1, "kalo")]), profiles
    )
    assert actual_df.collect() == [(1, "und", 0.0)]


@pytest.mark.parametrize("at_once", [1, 2, 50])
def test_ngram_counts_are_independent_of_block_size(monkeypatch, at_once):
    texts = ["", "a", "12 !", *(text for _, text, _ in training_rows())]

    def count_ngrams():
        return [dict(zip(*language_id._count_text_ngrams(text))) for text in texts]

    expected = count_ngrams()
    monkeypatch.setattr(language_id, "_LETTERS_AT_ONCE", at_once)
    assert count_ngrams() == expected
