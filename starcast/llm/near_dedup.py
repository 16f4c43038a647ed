"""Near-duplicate detection using similarity sketches, LSH banding and exact verification.

1. *Sketch.* Compute a sketch of each document's shingle set. Identical sets share one representative document.
2. *Band.* Documents whose sketches match on an entire band become candidates.
3. *Verify.* Compare each candidate's full set with its leader (the lowest id in one of its LSH buckets) and
   with one block of that leader's other followers. This resolves a group of any size in linear time.
4. *Resolve.* Buckets that still span several connected components may contain more edges. Their members are
   regrouped by their rarest shingles (prefix filtering), which loses no edges and separates documents that
   only share boilerplate. Unresolved groups are compared block by block, skipping block pairs within the group's
   largest component. Overlapping groups are merged for comparison only if that shuffles fewer sets.

Each task returns only a spanning forest of the edges it finds, so no group is expanded into all of its pairs.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starcast.functions.sql import named_columns
from starcast.llm.arrays import flatten_lists, slice_batches
from starcast.llm.components import LINK_SCHEMA, connected_components, link_to_roots
from starcast.llm.corpus import (
    ROW_KEY,
    attach,
    select_keyed_texts,
    compute_split_size,
    stored,
    materialize_group_counts,
    with_group_aggregates,
    exclude_rows,
)
from starcast.llm.sketches import (
    compute_band_keys,
    compute_intersection_sizes,
    compute_shingle_sets,
    compute_similarity_sketches,
)
from starcast.llm.words import Texts
from starcast.operators.lookup import Dimension
from starcast.sources.sizes import WORD_BYTES

BAND_WIDTH = 6
# The band count is chosen so that a pair exactly at the threshold shares no band with at most this probability.
FALSE_NEGATIVE_RATE = 1e-7
# Approximate maximum number of shingles per verification block. Each document counts as DOCUMENT_OVERHEAD
# additional shingles, which bounds the dimensions of the block's similarity matrix.
BLOCK_LOAD = 400_000
DOCUMENT_OVERHEAD = 800

_SKETCH_SCHEMA = "doc_id BIGINT, checksum INT, n_shingles BIGINT, set_digest STRING, bands ARRAY<BIGINT>"


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with a Jaccard similarity of at least ``threshold``.

    A document's shingle set holds the 64-bit hashes of its distinct ``shingle_words``-word n-grams, split on
    ASCII whitespace with A to Z lowercased. A document with fewer words forms a single shingle.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest
    id), ``kept`` (whether the row has that id) and the ``checksum`` that completes the row key.

    A text that is null or has no words has an empty set and matches nothing. A row with a null id also matches
    nothing, and is kept with a null ``component_id``. Rows with the same id are treated as one document in
    one component; if their texts differ, the one with the lowest checksum is used. A long text is processed
    in full, using about twenty times its size in memory, and may fill a block by itself. Other columns
    are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle needs at least one word"
        )
    similarity = Fraction(threshold).limit_denominator(10_000)
    texts = select_keyed_texts(docs)
    sketches = stored(
        texts.mapInArrow(
            lambda batches: _compute_sketch_batches(batches, shingle_words, threshold),
            _SKETCH_SCHEMA,
        )
    ).frame
    sketches_with_root = _with_identical_set_root(sketches)

    banded_df = sketches_with_root.where("doc_id = root").selectExpr(
        *ROW_KEY, "n_shingles", "explode(bands) AS band"
    )
    candidates = stored(
        with_group_aggregates(banded_df, ["band"], "n > 1", leader="min(doc_id)").drop(
            "n"
        )
    ).frame
    sets = _build_candidate_sets(candidates, texts, shingle_words)
    components = connected_components(
        _verify(_build_leader_blocks(candidates, sets), sets, similarity)
    )

    edges = sketches_with_root.select("doc_id", "root").union(components.frame)
    if blocks := _build_remaining_blocks(candidates, sets, components, similarity):
        edges = edges.union(_verify(blocks, sets, similarity))
    labelled_df = _with_component(
        sketches.select(*ROW_KEY, "n_shingles"), connected_components(edges)
    )
    return labelled_df.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
        "checksum",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their original columns."""
    return exclude_rows(
        docs, find_near_duplicates(docs, threshold, shingle_words).where("NOT kept")
    )


def choose_lsh_bands(threshold: float) -> tuple[int, int]:
    """Return the number of LSH bands and their width. Low thresholds use narrower bands to keep sketches short."""
    width = max(
        (width for width in range(1, BAND_WIDTH + 1) if threshold**width >= 0.2),
        default=1,
    )
    return (
        math.ceil(
            math.log(FALSE_NEGATIVE_RATE)
            / math.log(max(1 - threshold**width, FALSE_NEGATIVE_RATE))
        ),
        width,
    )


def _with_identical_set_root(sketches: DataFrame) -> DataFrame:
    """Keep one non-empty sketch per non-null ``doc_id`` and add ``root``, the lowest id with an identical shingle set."""
    aggregates = {
        name: f"min_by({name}, checksum)"
        for name in sketches.columns
        if name != "doc_id"
    }
    eligible_df = (
        sketches.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(*named_columns(**aggregates))
        .where("n_shingles > 0")
    )
    return stored(
        with_group_aggregates(eligible_df, ["set_digest"], root="min(doc_id)").drop(
            "set_digest", "n"
        )
    ).frame


def _build_candidate_sets(
    candidates: DataFrame, texts: DataFrame, shingle_words: int
) -> Dimension:
    """Materialize the full shingle sets of the candidates. Sets of other documents are never stored."""
    candidate_keys = candidates.select(*ROW_KEY).distinct().hint("merge")
    candidate_texts = texts.join(
        candidate_keys, list(ROW_KEY), "left_semi"
    ).dropDuplicates(list(ROW_KEY))
    schema = "doc_id BIGINT, shingles ARRAY<BIGINT>"
    return stored(
        candidate_texts.mapInArrow(
            lambda batches: _compute_shingle_batches(batches, shingle_words), schema
        ),
        "doc_id",
    )


def _build_leader_blocks(candidates: DataFrame, sets: Dimension) -> DataFrame:
    """Assign each follower to one block, together with the leader it shares the most bands with."""
    by_follower = candidates.where("doc_id > leader").groupBy("doc_id", "n_shingles")
    followers = by_follower.agg(*named_columns(leader="mode(leader, true)"))
    block_load = compute_split_size(
        sets, sets.bytes // WORD_BYTES + sets.size.rows * DOCUMENT_OVERHEAD, BLOCK_LOAD
    )
    with_block_counts = with_group_aggregates(
        stored(followers).frame,
        ["leader"],
        blocks=f"ceil({_total_load_expr()} / {block_load})",
    )
    doc_ids_expr = "explode(array(doc_id, leader)) AS doc_id"
    return with_block_counts.selectExpr(
        "leader AS family", "pmod(xxhash64(doc_id), blocks) AS block", doc_ids_expr
    ).distinct()


def _build_remaining_blocks(
    candidates: DataFrame, sets: Dimension, components: Dimension, similarity: Fraction
) -> DataFrame | None:
    """Return blocks covering every candidate pair that could still merge two components, or None if there are none."""
    unresolved_df = _filter_unresolved_groups(
        _with_component(candidates.select("doc_id", "band"), components), "band"
    )
    unresolved_sets = stored(
        sets.frame.join(
            unresolved_df.select("doc_id").distinct().hint("merge"),
            "doc_id",
            "left_semi",
        )
    )
    if not unresolved_sets.size.rows:
        return None
    prefixes = _select_prefix_shingles(unresolved_sets.frame, components, similarity)
    # Adjacent shingles usually occur in the same documents, so hash the member ids to deduplicate their groups.
    prefix_groups = _filter_unresolved_groups(
        prefixes, "rare", roster="bit_xor(xxhash64(doc_id))", load=_total_load_expr()
    )
    memberships = stored(
        prefix_groups.select(
            "doc_id", "n_shingles", "component_id", "first_id", "roster", "load"
        ).distinct()
    )
    return _blocks_of_open_groups(memberships.frame) if memberships.size.rows else None


def _filter_unresolved_groups(
    members: DataFrame, key: str, **aggregates: str
) -> DataFrame:
    """Keep the members of groups that span multiple components, adding each group's ``first_id`` and ``aggregates``."""
    spans_components = "min(component_id) < max(component_id)"
    return with_group_aggregates(
        members,
        [key],
        "is_open",
        is_open=spans_components,
        first_id="min(doc_id)",
        **aggregates,
    )


def _select_prefix_shingles(
    sets: DataFrame, components: Dimension, similarity: Fraction
) -> DataFrame:
    """Apply prefix filtering: select a few ``rare`` shingles per document so that any two similar documents share one.

    Shingles are ordered by ascending document frequency. Similar sets of sizes x <= y share at least
    t / (1 + t) * (x + y) shingles, so each has at least that many remaining from their first shared shingle onward.
    """
    shingles = sets.selectExpr(
        "doc_id", "bigint(size(shingles)) AS n_shingles", "explode(shingles) AS shingle"
    )
    remaining_expr = "bigint(row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, shingle DESC)) AS remaining"
    shared_shingles = with_group_aggregates(shingles, ["shingle"], "n > 1")
    ranked_df = shared_shingles.selectExpr(
        "doc_id", "n_shingles", "shingle AS rare", remaining_expr
    )
    numerator = similarity.numerator
    denominator = similarity.denominator
    prefixes = stored(
        _with_component(
            ranked_df.where(f"{denominator} * remaining >= {numerator} * n_shingles"),
            components,
        )
    ).frame

    def min_overlap_predicate(other_size: str) -> str:
        return f"{numerator + denominator} * remaining >= {numerator} * (n_shingles + {other_size})"

    min_size_expr = f"min(IF({min_overlap_predicate('n_shingles')}, n_shingles, NULL))"
    shared_prefixes = with_group_aggregates(
        prefixes, ["rare"], "n > 1 AND smallest > 0", smallest=min_size_expr
    )
    return shared_prefixes.where(min_overlap_predicate("smallest")).drop("n")


def _blocks_of_open_groups(listed: DataFrame) -> DataFrame:
    """Pair each block outside a family's largest component (``core``) with every other block of that family."""
    documents = stored(_assign_families(listed)).frame
    component_loads = documents.groupBy("family", "component_id").agg(
        *named_columns(n="count(*)", load=_total_load_expr())
    )
    plan_aggregates = named_columns(
        n="sum(n)",
        core="max_by(component_id, struct(load, component_id))",
        core_blocks=_block_count_expr("max(load)"),
        outer_blocks=_block_count_expr("sum(load) - max(load)"),
    )
    block_plans, skew = materialize_group_counts(
        component_loads.groupBy("family").agg(*plan_aggregates), "family"
    )
    hash_expr = "xxhash64(doc_id)"
    own_block_expr = f"IF(component_id = core, outer_blocks + pmod({hash_expr}, core_blocks), pmod({hash_expr}, outer_blocks))"
    other_blocks_expr = (
        "sequence(0, outer_blocks + IF(component_id = core, 0, core_blocks) - 1)"
    )
    block_pairs = attach(documents, block_plans, skew=skew).selectExpr(
        "*", f"{own_block_expr} AS own", f"explode({other_blocks_expr}) AS other"
    )
    pair_id_expr = "shiftleft(least(own, other), 32) + greatest(own, other) AS block"
    return block_pairs.where("own != other").selectExpr(
        "family", pair_id_expr, "doc_id"
    )


def _assign_families(listed: DataFrame) -> DataFrame:
    """Assign one ``family`` per group, or one per cluster of overlapping groups, whichever shuffles fewer sets.

    With separate groups, a set is shuffled for each group it belongs to. With merged groups, it is shuffled
    once per block of the whole cluster.
    """
    clusters = connected_components(listed.select("doc_id", "first_id").distinct())
    clustered_df = stored(
        attach(listed, clusters).selectExpr("*", "coalesce(root, doc_id) AS cluster")
    ).frame
    doc_costs = clustered_df.groupBy("cluster", "doc_id", "n_shingles").agg(
        *named_columns(apart=f"sum({_block_count_expr('load')})")
    )
    cost_aggregates = named_columns(
        n="sum(apart)",
        together=f"count(*) * {_block_count_expr(_total_load_expr())} <= sum(apart)",
    )
    merge_decisions, skew = materialize_group_counts(
        doc_costs.groupBy("cluster").agg(*cost_aggregates), "cluster"
    )
    with_merge_flag = attach(
        clustered_df, merge_decisions.select("together"), skew=skew
    )
    family_expr = "IF(together, xxhash64(cluster), roster) AS family"
    return with_merge_flag.selectExpr(
        "doc_id", "n_shingles", "component_id", family_expr
    ).distinct()


def _total_load_expr() -> str:
    return f"sum(n_shingles + {DOCUMENT_OVERHEAD})"


def _block_count_expr(load: str) -> str:
    return f"ceil(({load}) / {BLOCK_LOAD})"


def _with_component(rows: DataFrame, components: Dimension) -> DataFrame:
    return attach(rows, components).selectExpr(
        "* EXCEPT (root)", "coalesce(root, doc_id) AS component_id"
    )


def _verify(blocks: DataFrame, sets: Dimension, similarity: Fraction) -> DataFrame:
    blocks_with_sets = attach(blocks, sets, "inner")
    return blocks_with_sets.groupBy("family", "block").applyInArrow(
        lambda block: _link_similar_documents(block, similarity), LINK_SCHEMA
    )


def _compute_sketch_batches(
    batches: Iterable[pa.RecordBatch], shingle_words: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    n_bands, band_width = choose_lsh_bands(threshold)
    for batch in slice_batches(batches, 2**20):
        shingles, offsets = compute_shingle_sets(Texts.of(batch["body"]), shingle_words)
        band_keys = compute_band_keys(
            compute_similarity_sketches(shingles, offsets, n_bands * band_width),
            band_width,
        )
        yield pa.record_batch(
            {
                **{key: batch[key] for key in ROW_KEY},
                "n_shingles": np.diff(offsets),
                "set_digest": [
                    hashlib.sha256(shingles[start:end]).hexdigest()[:32]
                    for start, end in pairwise(offsets.tolist())
                ],
                "bands": pa.ListArray.from_arrays(
                    n_bands * np.arange(len(batch) + 1),
                    band_keys.ravel().view(np.int64),
                ),
            }
        )


def _compute_shingle_batches(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingles, offsets = compute_shingle_sets(Texts.of(batch["body"]), shingle_words)
        shingle_lists = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
        yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingle_lists})


def _link_similar_documents(block: pa.Table, similarity: Fraction) -> pa.Table:
    block = block.select(["doc_id", "shingles"]).sort_by("doc_id")
    shingles, sizes = flatten_lists(block["shingles"])
    intersection_sizes = compute_intersection_sizes(shingles.to_numpy(), sizes)
    is_similar = similarity.denominator * intersection_sizes >= similarity.numerator * (
        sizes[:, None] + sizes - intersection_sizes
    )
    return link_to_roots(
        block["doc_id"].to_numpy(), *np.nonzero(np.triu(is_similar, 1))
    )
