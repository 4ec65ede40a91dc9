"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from obsflow.operators.reuse import PersistFn, holding, materialize, staged
from obsflow.sources.files import create_temp_dir


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    endpoints = array("a", "b")
    a_if_lower = when(xxhash64(lit(seed), "a") < xxhash64(lit(seed), "b"), col("a"))
    candidates = edges.select(
        explode(endpoints).alias("node"), a_if_lower.otherwise(col("b")).alias("offer")
    )
    representative = min_by("offer", xxhash64(lit(seed), "offer"))
    return candidates.groupBy("node").agg(representative.alias("component"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``component`` from ``labels``, if it has one."""
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    relabelled = df.join(lookup, column, "left").withColumn(
        column, coalesce("_label", column)
    )
    return relabelled.select(*df.columns)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter("a != b").distinct()


def _contract_graph(edges: DataFrame, persist: PersistFn) -> list[DataFrame]:
    """Contract the graph and return each iteration's node-to-representative mapping.

    An iteration's staged edges are deleted once the next iteration's have been written.
    """
    mappings = []
    staging_dir = create_temp_dir(edges.sparkSession, "edges")
    with ExitStack() as stack:
        while True:
            with stack.pop_all():
                edges = stack.enter_context(
                    staged(_normalise_edges(edges), staging_dir)
                )
            if edges.isEmpty():
                return mappings
            mappings.append(
                mapping := persist(_choose_representatives(edges, seed=len(mappings)))
            )
            edges = _relabel(_relabel(edges, "a", mapping), "b", mapping)


def label_components(df: DataFrame, column: str, edges: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with the representative of its connected component.

    ``edges`` has the columns ``a`` and ``b``. Each iteration merges nodes into their neighbours,
    shrinking the graph by a constant factor regardless of topology, so even a long chain
    converges in O(log n) iterations. A component is never collected into a single task.
    """
    with holding(df.sparkSession, "leaders") as persist:
        if not (mappings := _contract_graph(edges, persist)):
            return df
        labels = mappings.pop()
        for mapping in reversed(mappings):
            labels = _relabel(mapping, "component", labels)
        return _relabel(df, column, materialize(labels, "components"))
