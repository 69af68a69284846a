"""Quality filtering with a short-circuit cascade of rules, using only built-in Spark functions.

A document is rejected by the first rule it fails, and later rules are not evaluated for it. Rules
are therefore ordered by rejections per unit of cost, both measured on a sample. The sample affects
only the rule order, never whether a document is kept. No text is shuffled.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.corpus import WORD_PATTERN, text_or_empty, words
from cartlake.llm.frames import stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3

# Runtime differences below this threshold are scheduling noise.
_MIN_SECONDS = 0.005


@dataclass(frozen=True)
class Rule:
    """A named rejection condition. A row passes if the condition evaluates to null."""

    name: str
    rejects: Column


@dataclass(frozen=True)
class CascadeStep:
    """A rule in the cascade, with its cost and selectivity measured on the sample.

    Attributes:
        seconds: Time taken to evaluate the rule on the whole sample.
        selectivity: Fraction of rows rejected, among those that pass all earlier steps.
    """

    rule: Rule
    seconds: float
    selectivity: float


def text_measures(text: Column, word_list: Column | None = None) -> dict[str, Column]:
    """Return expressions for the counts used by the standard rules; all are 0 for empty text.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts any of ``#*$%&|<>``.
    ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts the words covered by any three-word window that occurs more than once.
    """
    word_list = words(text) if word_list is None else word_list
    measures = {
        "n_words": F.size(word_list),
        "word_chars": F.length(F.array_join(word_list, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": _evaluate_once(
            _non_blank_lines(text),
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": _evaluate_once(word_list, _count_words_in_repeated_windows),
    }
    return {name: measure.cast("long") for name, measure in measures.items()}


def with_measures(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` (empty if null) and :func:`text_measures`, splitting words once."""
    words_df = docs.select(
        "doc_id", text_or_empty().alias("text"), words(text_or_empty()).alias("words")
    )
    return words_df.withColumns(text_measures(F.col("text"), F.col("words"))).drop(
        "words"
    )


def base_rules(measures: Mapping[str, Column]) -> list[Rule]:
    """Return the two rules that apply to any corpus: minimum word count and maximum repetition."""
    n_words = measures["n_words"]
    return [
        Rule("too_few_words", n_words < MIN_WORDS),
        Rule(
            "repeated_phrases",
            100 * measures["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words,
        ),
    ]


def standard_rules(measures: Mapping[str, Column] | None = None) -> list[Rule]:
    """Return quality rules for prose in any language with space-delimited words.

    Args:
        measures: Precomputed :func:`text_measures` columns. If omitted, each rule computes the
            measures it needs from ``text``, and only for the rows that reach it.
    """
    text = text_or_empty()
    measures = text_measures(text) if measures is None else measures
    n_words = measures["n_words"]
    word_chars = measures["word_chars"]
    return [
        *base_rules(measures),
        Rule("odd_word_length", ~F.try_divide(word_chars, n_words).between(2, 14)),
        Rule("many_symbols", measures["n_symbols"] > 0.25 * n_words),
        Rule(
            "repeated_lines",
            measures["n_dup_lines"] > 0.5 * F.size(_non_blank_lines(text)),
        ),
        Rule("shouting", _count_matching_chars(text, r"\p{Lu}+") > 0.5 * word_chars),
        Rule(
            "few_letters",
            _count_matching_chars(text, r"[^\p{L}\p{M}\s]+") > 0.5 * word_chars,
        ),
        Rule("filler_text", text.rlike("(?i)lorem ipsum dolor")),
    ]


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int = 2000
) -> list[CascadeStep]:
    """Order ``rules`` by profiling them on a random sample of about ``sample_rows`` documents."""
    return order_rules(draw_sample(docs, sample_rows), rules)


def draw_sample(docs: DataFrame, sample_rows: int = 2000) -> DataFrame:
    """Return a uniform random sample of about ``sample_rows`` rows."""
    return docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)


def order_rules(sample: DataFrame, rules: Sequence[Rule]) -> list[CascadeStep]:
    """Greedily order rules by the number of remaining rows they reject per second of runtime.

    Counting only the remaining rows avoids crediting a rule for rows that an earlier rule has
    already rejected. Ties go to the cheaper rule.
    """
    sample = stored(sample)
    failure_flags = F.array(*(_null_as_false(rule.rejects) for rule in rules)).alias(
        "broken"
    )
    remaining = sample.groupBy(failure_flags).count().collect()
    overhead = min(
        _seconds(sample, F.octet_length(text_or_empty()) < 0) for _ in range(2)
    )
    costs = {
        idx: max(_seconds(sample, rule.rejects) - overhead, _MIN_SECONDS)
        for idx, rule in enumerate(rules)
    }
    steps = []
    while costs:
        n_rejected = {
            idx: sum(n for failed, n in remaining if failed[idx]) for idx in costs
        }
        best_idx = max(
            costs, key=lambda idx: (n_rejected[idx] / costs[idx], -costs[idx])
        )
        n_remaining = max(sum(n for _, n in remaining), 1)
        steps.append(
            CascadeStep(
                rules[best_idx], costs.pop(best_idx), n_rejected[best_idx] / n_remaining
            )
        )
        remaining = [row for row in remaining if not row.broken[best_idx]]
    return steps


def first_failed_rule(steps: Sequence[CascadeStep]) -> Column:
    """Return the name of the first rule that rejects a row, or null. Evaluation short-circuits."""
    failures = [F.when(step.rule.rejects, step.rule.name) for step in steps]
    return F.coalesce(*failures, F.lit(None).cast("string"))


def apply_rules(
    docs: DataFrame, steps: Sequence[CascadeStep] | None = None
) -> DataFrame:
    """Add or replace ``rejected_by`` and ``kept``, using the standard rules by default.

    ``kept`` never depends on step order. ``rejected_by`` does when a row fails several rules, so
    pass the same steps for reproducible results. Null and empty texts fail ``too_few_words``;
    duplicate rows get the same result.
    """
    steps = plan_cascade(docs, standard_rules()) if steps is None else steps
    evaluated = docs.withColumn("rejected_by", first_failed_rule(steps))
    return evaluated.withColumn("kept", F.isnull("rejected_by"))


def _seconds(sample: DataFrame, condition: Column) -> float:
    writer = (
        sample.select(condition.alias("rejected")).write.format("noop").mode("append")
    )
    start_time = time.perf_counter()
    writer.save()
    return time.perf_counter() - start_time


def _null_as_false(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a variable so Spark does not recompute it per element inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return F.length(F.array_join(F.regexp_extract_all(text, F.lit(pattern), 0), ""))


def _count_words_in_repeated_windows(word_list: Column) -> Column:
    """Count words in repeated n-grams in O(n log n) by sorting so that duplicates are adjacent."""

    def build_window(start: Column) -> Column:
        phrase = F.concat_ws(
            " ", *(word_list[start + offset] for offset in range(WINDOW_WORDS))
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(windows: Column) -> Column:
        def get_word_positions(idx: Column) -> Column:
            starts = (windows[idx]["start"], windows[idx - 1]["start"])
            return F.array(
                *(start + offset for start in starts for offset in range(WINDOW_WORDS))
            )

        duplicate_indices = F.filter(
            F.sequence(F.lit(1), F.size(windows) - 1),
            lambda idx: windows[idx]["phrase"] == windows[idx - 1]["phrase"],
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_word_positions))
            )
        )

    last_start = F.size(word_list) - WINDOW_WORDS
    windows = F.sort_array(F.transform(F.sequence(F.lit(0), last_start), build_window))
    return F.when(
        last_start > 0, _evaluate_once(windows, count_covered_words)
    ).otherwise(0)
