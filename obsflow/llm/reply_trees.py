"""Order reply trees by depth-first preorder traversal, visiting the oldest replies first."""

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list

from obsflow.llm.batches import map_rows
from obsflow.operators.reuse import PersistFn
from obsflow.operators.series import with_row_number


def _traverse_trees(trees: Iterator[tuple]) -> Iterator[tuple]:
    for (links,) in trees:
        children = defaultdict(list)
        for message, parent in sorted(links, reverse=True):
            children[parent].append(message)
        stack = [(root, 0) for root in children[None]]
        for position in range(len(links)):
            message, depth = stack.pop()
            yield message, position, depth
            stack += [(child, depth + 1) for child in children[message]]


def _build_euler_tours(links: DataFrame, persist: PersistFn) -> DataFrame:
    """Build Euler tours as linked lists: step ``2m`` enters message ``m``, ``2m + 1`` exits it."""
    siblings = with_row_number(links, "seat", ["parent", "message"], persist)
    prev_siblings = siblings.selectExpr(
        "parent", "seat + 1 AS seat", "message AS elder"
    )
    last_children = links.groupBy("parent").max("message").toDF("message", "youngest")
    entry_steps = siblings.join(prev_siblings, ["seat", "parent"], "left").selectExpr(
        "2 * message", "coalesce(2 * elder + 1, 2 * parent)", "1L", "0L"
    )
    exit_steps = links.join(last_children, "message", "left").selectExpr(
        "2 * message + 1", "coalesce(2 * youngest + 1, 2 * message) AS back", "0L", "1L"
    )
    return entry_steps.union(exit_steps).toDF("step", "back", "ins", "outs")


def _rank_euler_tours(links: DataFrame, persist: PersistFn) -> DataFrame:
    """Rank Euler tours by pointer jumping (Tarjan and Vishkin, 1985), using O(log n) joins.

    Each step has at most one incoming pointer, so the joins have no hot keys for any tree shape.
    """
    steps = persist(_build_euler_tours(links, persist))
    while not (unfinished := steps.filter("back IS NOT NULL")).isEmpty():
        predecessors = steps.toDF("back", "further", "more_ins", "more_outs")
        updated = unfinished.join(predecessors, "back").selectExpr(
            "step", "further", "ins + more_ins", "outs + more_outs"
        )
        steps = persist(steps.filter("back IS NULL").union(updated))
    return steps.filter("step % 2 = 0").selectExpr(
        "step div 2 AS message", "ins - 1 AS position", "ins - outs - 1 AS depth"
    )


def reading_order(
    links: DataFrame, task_messages: int, persist: PersistFn
) -> DataFrame:
    """Return the preorder ``position`` and ``depth`` of each ``message`` in its tree.

    ``links`` has ``message``, ``parent`` (null for a root), ``root`` and ``n_messages`` (the tree
    size). Trees up to size ``task_messages`` are traversed in one task; larger trees use joins.
    """
    is_small = col("n_messages") <= task_messages
    edge_list = collect_list(array("message", "parent")).alias("links")
    trees = links.filter(is_small).groupBy("root").agg(edge_list).select("links")
    positions = map_rows(
        trees, _traverse_trees, "message long, position long, depth long"
    )
    large_tree_links = links.filter(~is_small).select("message", "parent")
    return (
        positions
        if large_tree_links.isEmpty()
        else positions.union(_rank_euler_tours(large_tree_links, persist))
    )
