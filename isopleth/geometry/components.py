"""Connected components of a graph of any size and diameter."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, expr

from isopleth.joins import join_lookup
from isopleth.scratch import materialize

LINKS_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return the ``component`` of each ``node`` in ``links``, an edge list of bigint IDs ``a`` and ``b``.

    Each component is identified by one of its node IDs. Nodes with no link to another node are omitted.

    In each iteration, every task contracts its partition in chunks of ``links_per_task`` links, producing one root
    per local component. When a node is assigned multiple roots, links between those roots form the next iteration's
    graph. Roots are chosen by a hash salted with the iteration number, so even a long chain shrinks by a constant
    fraction each time, and a high-degree node costs one row per task that processes it.
    """
    root_mappings = []
    links = links.select("a", "b").filter("a != b")
    has_conflicts = True
    while has_conflicts:
        hashed_links = links.hint("rebalance", "a").selectExpr(
            "a",
            "b",
            *(
                f"xxhash64({endpoint}, {len(root_mappings)}) AS {endpoint}_draw"
                for endpoint in "ab"
            ),
        )
        local_roots = hashed_links.mapInArrow(
            partial(_contract_links, max(links_per_task, 1)), "node bigint, root bigint"
        )
        observation = Observation()
        roots = local_roots.groupBy("node").agg(
            F.min("root").alias("root"), collect_set("root").alias("roots")
        )
        roots = materialize(
            roots.observe(observation, expr("count_if(size(roots) > 1) AS torn")),
            "roots",
        )
        root_mappings.append(roots.drop("roots"))
        links = roots.selectExpr("root AS a", "explode(roots) AS b").filter("a != b")
        has_conflicts = observation.get["torn"] > 0

    labels = root_mappings.pop().toDF("node", "component")
    for roots in reversed(root_mappings):
        resolved = join_lookup(roots, labels.toDF("root", "component"), "root", "left")
        labels = materialize(
            resolved.selectExpr("node", "coalesce(component, root) AS component"),
            "components",
        )
    return labels


def with_component(
    nodes: DataFrame,
    node_col: str,
    links: DataFrame,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Add the ``component`` in ``links`` of each ID in ``node_col``. An isolated node is its own component."""
    labels = connected_components(links, links_per_task).toDF(node_col, "component")
    return nodes.join(labels, node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest node in the component of each node 0 to ``num_nodes`` - 1, given links ``src[i], dst[i]``.

    Uses vectorised union-find: attach the higher root of each link to the lower one, compress the paths, and
    repeat until both endpoints of every link share a root.
    """
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract_links(
    links_per_task: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, links_per_task):
            buffer.append(batch.slice(start, links_per_task))
            buffered_rows += buffer[-1].num_rows
            if buffered_rows >= links_per_task:
                yield _compute_roots(pa.Table.from_batches(buffer))
                buffer, buffered_rows = [], 0
    if buffer:
        yield _compute_roots(pa.Table.from_batches(buffer))


def _compute_roots(links: pa.Table) -> pa.RecordBatch:
    """Map each node to its local root. Hashing a bigint is one-to-one, so a hash uniquely identifies its node."""
    hashes = np.concatenate([links["a_draw"].to_numpy(), links["b_draw"].to_numpy()])
    _, first_indices, endpoint_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])[
        first_indices
    ]
    return pa.record_batch(
        {
            "node": nodes,
            "root": nodes[
                find_component_roots(*endpoint_indices.reshape(2, -1), len(nodes))
            ],
        }
    )
