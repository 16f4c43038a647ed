"""Connected components of a document graph, using local contraction and pointer jumping."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starcast.functions.sql import named_columns
from starcast.llm.corpus import stored
from starcast.operators.lookup import Dimension, lookup

LINK_SCHEMA = "doc_id BIGINT, root BIGINT"
LINKS_PER_TASK = 500_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> Dimension:
    """Given an edge list, map each ``doc_id`` to ``root``, the smallest id in its component. Roots are omitted.

    Each iteration hash-partitions the edges into groups of bounded size, contracts each group into stars
    centered on its smallest ids, and repoints each document to its root's root. The edge count never
    grows, and path lengths halve in every iteration.
    """
    edges = links.toDF("a", "b").where("a != b")
    forest = stored(
        edges.selectExpr("greatest(a, b) AS doc_id", "least(a, b) AS root"), "doc_id"
    )
    while forest.size.rows:
        n_partitions = math.ceil(forest.size.rows / links_per_task)
        partitioned = forest.frame.selectExpr(
            "doc_id", "root", f"pmod(xxhash64(doc_id), {n_partitions}) AS part"
        )
        forest = stored(
            partitioned.groupBy("part").applyInArrow(_contract_links, LINK_SCHEMA),
            "doc_id",
        )
        if n_partitions == 1:
            break
        min_roots = forest.frame.groupBy("doc_id").agg(
            *named_columns(onward="min(root)")
        )
        parents = stored(min_roots.withColumnRenamed("doc_id", "root"), "root")
        with_grandparents = lookup(forest.frame, parents.select("onward"))
        compressed = with_grandparents.groupBy(
            "doc_id", *named_columns(root="coalesce(onward, root)")
        ).agg(*named_columns(moved="count(onward)"))
        forest = stored(compressed, "doc_id", moved="sum(moved)")
        if not forest.totals["moved"] and forest.size.rows == parents.size.rows:
            break
    return forest.select("root")


def link_to_roots(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Map each non-root id to its component's smallest id, in memory. Edges are index pairs into ascending ``ids``."""
    root = np.arange(len(ids))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    has_parent = root != np.arange(len(ids))
    return pa.table({"doc_id": ids[has_parent], "root": ids[root[has_parent]]})


def _contract_links(links: pa.Table) -> pa.Table:
    ids, indices = np.unique(
        np.concatenate([links["doc_id"], links["root"]]), return_inverse=True
    )
    return link_to_roots(ids, *np.split(indices, 2))
