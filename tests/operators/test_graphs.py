import pytest
from pyspark.sql import functions as F

from cartlake.operators import graphs
from cartlake.operators.graphs import propagate, find_tree_roots
from cartlake.session import materialize
from tests.support.compare import assert_same_rows
from tests.support.shop import make_dataframe


@pytest.mark.usefixtures("split_small_groups")
def test_find_tree_roots_resolves_nodes_at_any_depth(spark):
    chain = [(n, max(n - 1, 0)) for n in range(40)]
    star = [(n, 100) for n in range(100, 130)]
    roots_df = find_tree_roots(
        make_dataframe(spark, "node int, parent int", [*chain, *star, (200, 200)])
    )
    assert_same_rows(roots_df, [*[(n, 0) for n in range(40)], *star, (200, 200)])


@pytest.mark.usefixtures("split_small_groups")
@pytest.mark.parametrize("spokes", [0, 200], ids=["ring", "hub"])
def test_propagate_does_not_reshuffle_edges(spark, monkeypatch, spokes):
    plans = []

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan())
        return materialize(df)

    def get_shuffled_columns(plan):
        node_columns = (
            set(plan.schema().fieldNames()) if plan.nodeName() == "Exchange" else set()
        )
        children = plan.children()
        return node_columns.union(
            *(get_shuffled_columns(children.apply(n)) for n in range(children.size()))
        )

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    ring = [(n, (n + 1) % 400, 0.5) for n in range(400)]
    hub = [(0, n, 0.0) for n in range(spokes)]
    edges_df = make_dataframe(spark, "node int, target int, weight double", ring + hub)
    result_df = propagate(
        edges_df, make_dataframe(spark, "node int, value double", [(0, 64.0)]), steps=6
    )

    assert_same_rows(result_df.where(F.col("value") > 0), [(6, 1.0)])
    shuffled_columns = [get_shuffled_columns(plan.initialPlan()) for plan in plans[1:]]
    assert [columns & {"value", "weight"} for columns in shuffled_columns] == [
        {"value"}
    ] * 2
