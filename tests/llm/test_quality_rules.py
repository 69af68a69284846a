import random
from collections import Counter

from pyspark.sql import functions as F

from cartlake.llm import quality_rules
from cartlake.llm.quality_rules import Rule, CascadeStep
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    executed_plan,
    prose,
    split,
)


def plain_measures(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_measures_match_reference_implementation(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab \n#", k=rng.randint(0, 60))) for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "x y z x y z",
        "x y z x",
        prose(1, 30_000),
    ]
    actual = collect_by_id(
        quality_rules.with_measures(documents(spark, enumerate(texts))).drop("text")
    )
    assert [actual[n][1:] for n in range(len(texts))] == list(
        map(plain_measures, texts)
    )


def test_standard_rules_reject_low_quality_text_and_keep_prose(spark):
    # The low-quality texts are synthetic.
    words = split(prose(2))
    cases = {
        None: prose(2),
        "too_few_words": prose(2, 49),
        "repeated_phrases": " ".join(words[:20] * 4),
        "odd_word_length": " ".join(word * 9 for word in words),
        "many_symbols": " ".join(f"{word}#" for word in words),
        "repeated_lines": prose(2) + "\nmenu" * 12,
        "shouting": prose(2).upper(),
        "few_letters": " ".join(str(1000 + n) for n in range(80)),
        "filler_text": prose(2) + " Lorem ipsum dolor sit amet",
    }
    steps = [CascadeStep(rule, 0, 0) for rule in quality_rules.standard_rules()]
    actual = collect_by_id(
        quality_rules.apply_rules(documents(spark, enumerate(cases.values())), steps)
    )
    assert [actual[n].rejected_by for n in range(len(cases))] == list(cases)
    assert [n for n, row in actual.items() if row.kept] == [0]


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark, monkeypatch):
    rules = [
        Rule("dear", F.col("doc_id") < 90),
        Rule("overlapping", F.col("doc_id") < 45),
        Rule("cheap", F.col("doc_id") < 50),
        Rule("rare", F.col("doc_id") >= 95),
    ]
    timings = iter([1, 1, 21, 2, 2, 2])
    monkeypatch.setattr(quality_rules, "_seconds", lambda *_: next(timings))
    steps = quality_rules.plan_cascade(
        documents(spark, [(n, "") for n in range(100)]), rules
    )
    assert [step.rule.name for step in steps] == [
        "cheap",
        "rare",
        "dear",
        "overlapping",
    ]
    assert [step.selectivity for step in steps] == [0.5, 0.1, 40 / 45, 0]


def test_cascade_short_circuits_on_rejected_rows(spark):
    raise_if_evaluated = F.when(
        F.col("doc_id") == 0, F.raise_error("evaluated").cast("boolean")
    )
    steps = [
        CascadeStep(Rule("first", F.col("doc_id") == 0), 0, 0),
        CascadeStep(Rule("trap", raise_if_evaluated), 0, 0),
    ]
    actual = collect_by_id(
        quality_rules.apply_rules(documents(spark, [(0, "a"), (1, "b")]), steps)
    )
    assert (actual[0].rejected_by, actual[1].kept) == ("first", True)


def test_apply_rules_uses_no_python_udf_or_shuffle(spark):
    docs_df = documents(
        spark, [(1, prose(3, 20_000, " ".join(split(prose(4, 300))))), (2, None)]
    )
    rejected_df = quality_rules.apply_rules(docs_df).where(~F.col("kept"))
    assert 2 in collect_by_id(rejected_df)
    assert not any(
        node in executed_plan(rejected_df) for node in ("Python", "MapIn", "Exchange")
    )
