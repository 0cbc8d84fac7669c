"""Extract the main text of web pages using a site style tree.

A site's full tree is never built in one place. Each page emits its style and text features per node, Spark aggregates
them into per-node entropies, and each page is then pruned using the statistics for its own nodes.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.llm.documents import unpack_row_with_result
from vaultloom.llm.runtime import materialize, ship_library
from vaultloom.llm.style_tree import NodeStats, PageTree
from vaultloom.operators.joins import skew_aware_join

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"


def extract_main_text(
    pages: DataFrame, margin: float = 0.6, broadcast_nodes: int = 200_000
) -> DataFrame:
    """Extract the article from each row's `html` into a `text` column, replacing any input column of that name.

    The text contains the article's blocks in page order, one per line. Pages with the same `url` host share a style
    tree. Importance ranges from 0 (content on every page of the site) to 1 (content unique to one page). A branch is
    pruned if its importance is `margin` below that of the article text. Elements marked up as menus, ads, comments
    or similar are always removed.

    Node statistics are broadcast if there are at most `broadcast_nodes` nodes in total and joined otherwise, with the
    same result. Null or empty html yields empty text. Pages without a host are evaluated on markup alone. Duplicate
    rows count as separate pages, and ties between articles on a page go to the first.
    """
    ship_library(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1))
    nested_pages = pages.select(host.alias("host"), F.struct("*").alias("row"))
    pages_with_host = nested_pages.filter("host != ''").select("host", "row.html")
    node_stats = materialize(_compute_node_stats(pages_with_host))

    stats_by_node: dict[int, NodeStats] = {}
    if node_stats.count() <= broadcast_nodes:
        stats_by_node = _index_stats_by_node(node_stats.toArrow().to_pylist())
        nested_pages = nested_pages.withColumn(
            "nodes", F.lit(None).cast(f"array<{node_stats.schema.simpleString()}>")
        )
    else:
        stats_per_page = _nodes_per_page(pages_with_host, node_stats).hint(
            "shuffle_hash"
        )
        nested_pages = nested_pages.withColumn(
            "page", F.xxhash64("host", "row.html")
        ).join(stats_per_page, "page", "left")
    broadcast_stats = pages.sparkSession.sparkContext.broadcast(stats_by_node)

    @F.arrow_udf("string")
    def extract_text(
        hosts: pa.Array, htmls: pa.Array, stats_lists: pa.Array
    ) -> pa.Array:
        stats_lookups = (
            (
                _index_stats_by_node(page_stats.as_py())
                if page_stats.is_valid
                else broadcast_stats.value
            )
            for page_stats in stats_lists
        )
        return pa.array(
            [
                tree.main_text(stats, margin)
                for tree, stats in zip(_build_page_trees(hosts, htmls), stats_lookups)
            ],
            pa.string(),
        )

    return unpack_row_with_result(
        nested_pages,
        F.struct(
            extract_text.asNondeterministic()("host", "row.html", "nodes").alias("text")
        ),
    )


def _compute_node_stats(pages: DataFrame) -> DataFrame:
    """Compute the `NodeStats` fields for each `node` that appears on more than one page."""
    feature_columns = ["node", "is_style", "hash", "weight"]

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(
                feature
                for tree in _build_page_trees(*batch.columns)
                for feature in tree.features()
            )
            yield pa.record_batch(
                [*zip(*counts), list(counts.values())], [*feature_columns, "n"]
            )

    def compute_repetition(condition: str) -> Column:
        weighted_mean = f"sum(weight * n * ln(n)) FILTER (WHERE {condition}) / sum(weight * n) FILTER (WHERE {condition})"
        return F.expr(f"coalesce(round({weighted_mean}, 9), 0)")

    features = pages.mapInArrow(
        count_features, "node long, is_style boolean, hash long, weight long, n long"
    )
    by_node = (
        features.groupBy(*feature_columns).agg(F.sum("n").alias("n")).groupBy("node")
    )
    return by_node.agg(
        F.expr("sum(n) FILTER (WHERE is_style)").alias("n_pages"),
        F.count_if("is_style").alias("n_styles"),
        compute_repetition("is_style").alias("style_repetition"),
        compute_repetition("NOT is_style").alias("text_repetition"),
    ).filter("n_pages > 1")


def _nodes_per_page(pages: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Collect the node statistics for each distinct `page` hash into a `nodes` array."""

    @F.arrow_udf("array<long>")
    def extract_node_ids(hosts: pa.Array, htmls: pa.Array) -> pa.Array:
        return pa.array(
            [sorted(set(tree.nodes)) for tree in _build_page_trees(hosts, htmls)],
            pa.list_(pa.int64()),
        )

    page_nodes = pages.select(
        F.xxhash64("host", "html").alias("page"),
        F.explode(extract_node_ids("host", "html")).alias("node"),
    )
    page_node_stats = skew_aware_join(materialize(page_nodes), node_stats, ["node"])
    return page_node_stats.groupBy("page").agg(
        F.collect_set(F.struct(*node_stats.columns)).alias("nodes")
    )


def _build_page_trees(hosts: pa.Array, htmls: pa.Array) -> Iterator[PageTree]:
    return (PageTree(host.as_py(), html.as_py()) for host, html in zip(hosts, htmls))


def _index_stats_by_node(rows: list[Mapping]) -> dict[int, NodeStats]:
    return {
        row["node"]: NodeStats(*(row[name] for name in NodeStats._fields))
        for row in rows
    }
