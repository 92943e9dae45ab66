"""Connected components against hand-made graphs."""

from __future__ import annotations

from hoefslag.operators.components import component_labels, connected_components


def test_long_chain_is_one_component(spark):
    n = 1500
    links = spark.range(n).selectExpr("(id * 7919) % 1501 AS a", "((id + 1) * 7919) % 1501 AS b")
    labels = component_labels(links).collect()
    assert len(labels) == n + 1 and {row.label for row in labels} == {0}


def test_shared_keys_and_lone_nodes(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 8)], "node long")
    links = spark.createDataFrame([(1, "x"), (3, "x"), (3, "y"), (5, "y"), (2, "z"), (4, "z"), (6, None), (7, None)],
                                  "node long, key string")
    labels = {row.node: row.label for row in connected_components(nodes, links).collect()}
    assert labels == {1: 1, 3: 1, 5: 1, 2: 2, 4: 2, 6: 6, 7: 7}
