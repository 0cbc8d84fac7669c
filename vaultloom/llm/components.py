"""Connected components of a document graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.llm.runtime import materialize
from vaultloom.operators.graphs import contract_to_stars

LINK_SCHEMA = "node long, parent long"
# Edges are first contracted locally in blocks of about this size, which avoids most passes over the full graph.
BLOCK_LINKS = 1 << 19


def connected_components(links: DataFrame) -> DataFrame:
    """Given edges from `node` to a smaller `parent`, map each `node` to the smallest node in its component."""
    links = materialize(links)

    def contract_block(block: pa.Table) -> pa.Table:
        return build_star_links(block["node"].to_numpy(), block["parent"].to_numpy())

    blocks = links.withColumn(
        "block", F.pmod(F.xxhash64("node"), F.lit(1 + links.count() // BLOCK_LINKS))
    )
    return contract_to_stars(
        blocks.groupBy("block").applyInArrow(contract_block, LINK_SCHEMA)
    )


def build_star_links(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Convert edges to star graphs that link each non-root `node` to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.table({"node": nodes[non_roots], "parent": nodes[parents[non_roots]]})
