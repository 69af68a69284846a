"""Tests for toxicity scoring. All insults and example sentences are synthetic."""

import random

import pytest

from cartlake.errors import CartlakeError
from cartlake.llm import fuzzy_lexicon, toxicity
from cartlake.llm.abuse_signals import Lexicon, score_context
from cartlake.llm.fuzzy_lexicon import FuzzyLexicon, allowed_edits
from tests.llm.support import collect_by_id, documents, prose

INSULTS = ("grobnik", "snarfhead", "zlutwig")


def edit_distance(a, b):
    prev_row, row = [], list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_prev_row, prev_row, row = prev_row, row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
            if i > 1 and j > 1 and (x, a[i - 2]) == (b[j - 2], y):
                row[-1] = min(row[-1], prev_prev_row[j - 2] + 1)
    return row[-1]


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def predictions(spark, model, texts):
    rows_by_id = collect_by_id(
        toxicity.score_toxicity(documents(spark, enumerate(texts)), model)
    )
    return [rows_by_id[doc_id].predicted for doc_id in range(len(texts))]


def train_model(spark):
    clean = [prose(n) + " grobnak" * (n % 20 == 0) for n in range(300)]
    toxic = [
        f"{prose(n)} {INSULTS[n % 3]} ka {INSULTS[n % 2]}" for n in range(300, 340)
    ]
    duplicates = [f"{prose(999)} {INSULTS[0]} {INSULTS[1]} bystander"] * 15
    docs_df = documents(spark, enumerate(clean + toxic + duplicates))
    label_rows = [(n, int(n >= 300)) for n in range(355)] + [
        (None, 1),
        (5, None),
        (300, 0),
    ]
    return toxicity.train(docs_df, labels(spark, label_rows))


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark)


def test_model_is_unchanged_when_labels_are_too_large_to_broadcast(
    spark, model, at_scale
):
    assert train_model(spark) == model


def test_large_lexicon_is_not_truncated(spark):
    terms = [f"grob{n}" for n in range(20_100)]
    toxic = [" ".join(random.Random(n).sample(terms, len(terms))) for n in range(8)]
    clean = [" ".join(f"ka{n}" for n in range(5000))] * 100
    labels_df = labels(spark, ((n, int(n < 8)) for n in range(108)))
    model = toxicity.train(documents(spark, enumerate(toxic + clean)), labels_df)
    assert model.lexicon.strengths.keys() == set(terms)


def test_raises_when_lexicon_exceeds_size_limit(spark, monkeypatch):
    rows = [
        ("grobnik", 40, 0),
        ("zlutwig", 40, 0),
        ("grobnak", 0, 15),
        ("ka", 40, 9000),
    ]
    counts_df = spark.createDataFrame(rows, "term string, toxic long, clean long")
    with pytest.raises(CartlakeError, match="2 abusive terms"):
        toxicity._learn_lexicons(counts_df, {}, 1)
    monkeypatch.setattr(toxicity, "_HARMLESS_WORDS_PER_TERM", 0)
    with pytest.raises(CartlakeError, match="1 harmless neighbours"):
        toxicity._learn_lexicons(counts_df, {}, 2)


def test_automaton_matches_brute_force_edit_distance(monkeypatch):
    monkeypatch.setattr(fuzzy_lexicon, "_MAX_TRANSITIONS", 2000)
    rng = random.Random(8)

    def generate_word():
        return "".join(rng.choices("abé", k=rng.randint(1, 12)))

    strengths = {generate_word(): rng.choice([0.5, 1.0]) for _ in range(40)}
    lexicon = FuzzyLexicon(strengths)
    for word in ["", *strengths, *(generate_word() for _ in range(800))]:
        candidates = [
            (edit_distance(word, term), -s, term) for term, s in strengths.items()
        ]
        best = min((c for c in candidates if c[0] <= allowed_edits(c[2])), default=None)
        assert lexicon.match(word) == (best and (best[2], best[0], -best[1]))


def test_adjacent_transposition_counts_as_one_edit():
    lexicon = FuzzyLexicon({"grobnik": 1.0, "zlut": 1.0})
    assert set(map(lexicon.match, ("rgobnik", "gorbnik", "grobnki"))) == {
        ("grobnik", 1, 1.0)
    }
    assert set(map(lexicon.match, ("rgobnki", "gnobrik", "zult"))) == {None}


def test_lexicon_includes_insults_and_excludes_words_inflated_by_duplicates(model):
    assert {term for term, s in model.lexicon.strengths.items() if s > 0.9} == set(
        INSULTS
    )
    assert "bystander" not in model.lexicon.strengths


def test_flags_misspelled_insults_but_not_similar_benign_words(spark, model):
    abusive = [
        "you GROBNIK!",
        "what a gr0bnik, a snarfhed",
        "you zlut*ig",
        "ka/snarfhead/lo",
    ]
    benign = [None, "", prose(2000), "grobnak grobnak", "grxbnxk"]
    assert predictions(spark, model, abusive + benign) == [1] * 4 + [0] * 5


def test_flags_obfuscated_short_terms_but_not_similar_benign_words(spark):
    clean = [prose(n) + " zlutt" * (n % 20 == 0) for n in range(300)]
    toxic = [f"{prose(n)} zlut ka vug" for n in range(300, 340)]
    labels_df = labels(spark, ((n, int(n >= 300)) for n in range(340)))
    model = toxicity.train(documents(spark, enumerate(clean + toxic)), labels_df)
    abusive = ["you zl*t", "you ZLUUT!", "you z1ut", "you v#g", "you vugg"]
    benign = ["you zlutt", "you zlat", "you zut", "you z**t", "you vag"]
    assert predictions(spark, model, abusive + benign) == [1] * 5 + [0] * 5


def test_distinguishes_quotation_from_abuse_without_labels(spark):
    model = toxicity.ToxicityModel(Lexicon({"grobnik": 1.0}))
    texts = [
        "you are a grobnik",
        'They wrote: "you are a grobnik."',
        "the word grobnik is rude",
    ]
    assert predictions(spark, model, texts) == [1, 0, 0]
    assert set(
        collect_by_id(toxicity.drop_toxic(documents(spark, enumerate(texts)), model))
    ) == {1, 2}


@pytest.mark.parametrize(
    ("window", "score"),
    [
        ("a X b", 1),
        ("« a X b »", 0.1),
        ("“X”", 0.1),
        ('"a" X "b"', 1),
        ("it's a X, isn't it", 1),
        ("I said you X", 1.5),
    ],
)
def test_quotation_discount_requires_enclosing_quotes(window, score):
    words = window.split()
    assert score_context(words, ["X" in word for word in words].index(True)) == score


def test_custom_terms_work_without_toxic_labels(spark):
    docs_df = documents(spark, [(1, prose(1))])
    model = toxicity.train(docs_df, labels(spark, [(1, 0)]), own_terms=["Grobnik"])
    assert predictions(spark, model, ["you grobnick", prose(1)]) == [1, 0]
