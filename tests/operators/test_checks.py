import pytest

from cartlake.errors import ChecksFailed
from cartlake.operators.checks import (
    AcceptedValues,
    NotNull,
    Unique,
    raise_if_failed,
    run_checks,
)
from tests.support.compare import assert_same_rows
from tests.support.shop import make_dataframe

RULES = [Unique("id"), NotNull("id"), AcceptedValues("status", ("placed",))]
ROWS = [("a", "placed"), ("a", "lost"), ("a", "lost"), (None, None), (None, "placed")]


def test_reports_failure_counts_per_rule(spark):
    models = {
        "bad": make_dataframe(spark, "id string, status string", ROWS),
        "empty": make_dataframe(spark, "id string, status string", []),
    }
    results_df = run_checks(models, {"bad": RULES, "empty": RULES})
    expected = [
        ("bad", "id", "unique", 1, False),
        ("bad", "id", "not_null", 2, False),
        ("bad", "status", "accepted_values", 1, False),
        ("empty", "id", "unique", 0, True),
        ("empty", "id", "not_null", 0, True),
        ("empty", "status", "accepted_values", 0, True),
    ]
    assert_same_rows(results_df, expected)
    with pytest.raises(ChecksFailed, match="bad.id not_null: 2 failures"):
        raise_if_failed(results_df)


@pytest.mark.parametrize(
    ("rule", "violation"),
    list(zip(RULES, [("a", 3), (None, 2), ("lost", 2)], strict=True)),
)
def test_violations_include_value_and_row_count(spark, rule, violation):
    assert_same_rows(
        rule.violations(make_dataframe(spark, "id string, status string", ROWS)),
        [violation],
    )
