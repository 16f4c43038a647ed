"""Merkle manifest of a corpus: a single root digest, plus an inclusion proof for every row.

Each group of rows forms a tree, and the groups' subroots are the leaves of a top-level tree. A node's rank,
written in base ``fan_out``, encodes its path to the root. The low digits become columns, and the remaining
digits identify its *block* (a subtree of bounded size).

* The tree is built bottom-up by aggregating over a block's digit columns one at a time, nesting the children
  in each node. All levels of a block share one shuffle and one sort. The block roots form the next *tier*.
* Proofs are generated top-down: each block receives its root's path and is exploded into leaves with their paths.

Assembling proofs therefore needs no joins, and no task holds more than one block of a tree, regardless of group size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.sql import array, named_columns, struct
from starcast.llm.corpus import stored, materialize_group_counts
from starcast.operators.lookup import lookup
from starcast.operators.ranking import with_position
from starcast.sources.store import Store, Version

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Maximum number of leaves per block. A block always has at least one level, even if fan_out exceeds this.
BLOCK_LEAVES = 64

_EMPTY_PATH = "CAST(array() AS ARRAY<STRUCT<before: STRING, after: STRING>>)"


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Return the SHA-256 of the concatenated fields, each encoded as "<UTF-8 byte length>:<value>", or "-" if null."""
    strings = (field.cast("string") for field in fields)
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )
        for value in strings
    )
    return F.sha2(F.concat(*encoded), 256)


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees saved in one store version. They take about two digests per row and contain no text."""

    version: Version

    @property
    def root(self) -> str | None:
        """The root digest of the corpus, or None if the corpus is empty."""
        return self.version.notes["root"]

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, group, carried columns, ``leaf``, ``subroot``, ``root`` and ``path``.

        A path has one step per level from the leaf to the root. Each step holds the concatenated
        digests of the siblings ``before`` and ``after`` the node.
        """
        root_df = self.version.spark.range(1).selectExpr(
            "0 AS tree", "id AS rank", f"{_EMPTY_PATH} AS path"
        )
        subroots = self._descend("groups", root_df).selectExpr(
            "node.tree", "0L AS rank", "path", "node.digest AS subroot"
        )
        metadata = self.version.notes
        leaves = self._descend("rows", subroots)
        return leaves.select(
            "node.doc_id",
            F.col("tree").alias(metadata["group"]),
            *(
                leaves.node[f"carried_{index}"].alias(name)
                for index, name in enumerate(metadata["carried"])
            ),
            F.col("node.digest").alias("leaf"),
            "subroot",
            F.lit(self.root).cast("string").alias("root"),
            "path",
        )

    def differences(self, docs: DataFrame) -> DataFrame:
        """Diff ``docs`` against the manifest: return each ``doc_id`` and ``leaf`` whose ``recorded`` and ``found`` counts differ."""
        expected_df = self.version.read("rows_0")
        for _ in range(self.version.notes["tiers"]["rows"][0]):
            expected_df = expected_df.selectExpr("explode(node.children) AS node")
        actual_df = docs.select(
            F.col("doc_id").cast("bigint"),
            _leaf_digest_from_names(self.version.notes["fields"]),
            F.lit(False),
        )
        combined_df = expected_df.selectExpr(
            "node.doc_id", "node.digest AS leaf", "true AS is_recorded"
        ).union(actual_df)
        counts = named_columns(
            recorded="count_if(is_recorded)", found="count_if(NOT is_recorded)"
        )
        return (
            combined_df.groupBy("doc_id", "leaf")
            .agg(*counts)
            .where("recorded != found")
        )

    def _descend(self, table_prefix: str, roots: DataFrame) -> DataFrame:
        """Expand each tree from its root to its leaves, extending ``path`` and propagating any extra root columns."""
        nodes = roots
        for tier, levels in reversed(
            list(enumerate(self.version.notes["tiers"][table_prefix]))
        ):
            blocks = self.version.read(f"{table_prefix}_{tier}").unionByName(
                nodes.drop("node", "width"), True
            )
            first_non_null = named_columns(
                **{
                    name: f"first({name}, true)"
                    for name in blocks.columns
                    if name not in ("tree", "rank")
                }
            )
            merged_df = (
                blocks.repartition("tree", "rank")
                .groupBy("tree", "rank")
                .agg(*first_non_null)
            )
            nodes = _explode_subtrees(merged_df, self.version.notes["fan_out"], levels)
        return nodes


def build_manifest(
    docs: DataFrame,
    store: Store,
    group: str = "lang",
    fields: Sequence[str] = LEAF_FIELDS,
    fan_out: int = 2,
    carry: Mapping[str, Column] | None = None,
) -> Manifest:
    """Build and commit a Merkle manifest whose leaves are the ``leaf_digest`` of each row's ``fields``.

    Within a ``group``, leaves are sorted by ascending ``doc_id``. Until one node remains, every ``fan_out``
    consecutive nodes are replaced by the SHA-256 of their hex digests; the last chunk may be shorter, even a
    single node. Subroots are sorted bytewise by group and combined into the root in the same way. ``carry``
    columns are stored with the leaves without being hashed, and are returned with the proofs.

    Null and empty fields hash differently, and null groups and ids sort first. Texts of any length are
    hashed in full on the map side and never shuffled. Rows with the same id are sorted by digest, and each
    duplicate row gets its own leaf. Other columns are ignored. An empty table has no root and no proofs.
    """
    if fan_out < 2:
        raise ValueError(f"A node needs at least two children, not {fan_out}")
    carry, version = carry or {}, store.begin()
    version.notes.update(
        group=group, fields=list(fields), fan_out=fan_out, carried=list(carry), tiers={}
    )
    leaf = F.struct(
        _leaf_digest_from_names(fields).alias("digest"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        *(
            column.alias(f"carried_{index}")
            for index, column in enumerate(carry.values())
        ),
    )
    tree_key = F.col(f"`{group}`").cast("string")
    leaves = stored(
        docs.select(
            tree_key.alias("tree"),
            leaf.alias("node"),
            F.spark_partition_id().alias("origin"),
        )
    )
    # Duplicate rows are interchangeable, so breaking ties by input partition can spread them across tasks.
    sorted_df = with_position(
        leaves.frame, "tree", "node.doc_id", "node.digest", "origin"
    )
    groups, skew = materialize_group_counts(
        sorted_df.groupBy("tree").agg(
            *named_columns(n="count(*)", first="min(position)")
        ),
        "tree",
    )
    ranked_df = lookup(sorted_df, groups, skew=skew).selectExpr(
        "tree", "position - first AS rank", "n AS width", "node"
    )

    subroots = with_position(
        _build_upper_tiers(version, "rows", ranked_df, groups.totals["most"]), "tree"
    ).selectExpr(
        "struct(node.digest, tree) AS node",
        "0 AS tree",
        "position - 1 AS rank",
        f"{groups.size.rows}L AS width",
    )
    root_row = _build_upper_tiers(version, "groups", subroots, groups.size.rows).first()
    version.notes["root"] = root_row and root_row.node.digest
    return Manifest(store.commit(version))


def verify_proofs(proofs: DataFrame, leaf: str = "leaf") -> DataFrame:
    """Add ``folded_root``, recomputed from the ``leaf`` column and ``path``, and ``verified`` (whether it equals ``root``)."""
    computed_root = F.aggregate(
        "path",
        leaf,
        lambda acc, step: F.sha2(F.concat(step.before, acc, step.after), 256),
    )
    return proofs.withColumn("folded_root", computed_root).withColumn(
        "verified", F.expr("(folded_root = root) IS TRUE")
    )


def proof_digest(path: str = "path") -> Column:
    """Return the SHA-256 of all sibling digests on a path, concatenated level by level and left to right."""
    return F.sha2(
        F.array_join(
            F.transform(path, lambda step: F.concat(step.before, step.after)), ""
        ),
        256,
    )


def _leaf_digest_from_names(fields: Sequence[str]) -> Column:
    return leaf_digest([F.col(f"`{name}`") for name in fields])


def _build_upper_tiers(
    version: Version, table_prefix: str, nodes: DataFrame, max_width: int
) -> DataFrame:
    """Write the tiers above ``nodes`` and return each tree's root. Each tree has ``width`` input nodes, ranked from 0."""
    fan_out = version.notes["fan_out"]
    tiers = version.notes["tiers"].setdefault(table_prefix, [])
    while max_width > 1 or not tiers:
        levels = 1
        while fan_out**levels < max_width and fan_out ** (levels + 1) <= BLOCK_LEAVES:
            levels += 1
        table = f"{table_prefix}_{len(tiers)}"
        block_size = fan_out**levels
        version.write({table: _aggregate_subtrees(nodes, fan_out, levels)})
        tiers.append(levels)
        next_width_expr = f"(width + {block_size - 1}) DIV {block_size} AS width"
        nodes = version.read(table).selectExpr(
            "tree", "rank", next_width_expr, "struct(node.digest) AS node"
        )
        max_width = -(-max_width // block_size)
    return nodes


def _aggregate_subtrees(nodes: DataFrame, fan_out: int, levels: int) -> DataFrame:
    """Aggregate each block into one nested ``node``. Nodes above a shallow tree's root pass their child's digest through."""
    digits = {
        f"digit_{level}": f"int(rank DIV {fan_out**level} % {fan_out})"
        for level in reversed(range(levels))
    }
    df = nodes.select(
        "tree",
        "width",
        "node",
        *named_columns(block=f"rank DIV {fan_out**levels}", **digits),
    )
    df = df.repartition("tree", "block")
    group_keys = ["tree", "block", "width", *digits]
    for level in range(levels):
        digit_col = group_keys.pop()
        children_expr = array(
            f"first(IF({digit_col} = {child_index}, node, NULL), true)"
            for child_index in range(fan_out)
        )
        digest_expr = f"IF(width > {fan_out**level}, sha2(array_join(children.digest, ''), 256), children[0].digest)"
        parents = df.groupBy(*group_keys).agg(
            *named_columns(children=f"array_compact({children_expr})")
        )
        df = parents.selectExpr(
            *group_keys, f"{struct(digest=digest_expr, children='children')} AS node"
        )
    return df.withColumnRenamed("block", "rank")


def _explode_subtrees(blocks: DataFrame, fan_out: int, levels: int) -> DataFrame:
    """Explode each block into its bottom-level nodes, each with its own ``rank`` and ``path``."""
    step_expr = struct(
        before="array_join(slice(node.children.digest, 1, place), '')",
        after=f"array_join(slice(node.children.digest, place + 2, {fan_out}), '')",
    )
    for level in reversed(range(levels)):
        path_expr = (
            f"IF(width > {fan_out**level}, concat(array({step_expr}), path), path)"
        )
        child_expr = struct(
            node="child", rank=f"rank * {fan_out} + place", path=path_expr
        )
        children_expr = (
            f"inline(transform(node.children, (child, place) -> {child_expr}))"
        )
        blocks = blocks.selectExpr("* EXCEPT (node, rank, path)", children_expr)
    return blocks
