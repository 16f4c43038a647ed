"""Mix sources to target weights using balanced sampling of whole documents.

A source's target determines the expected number of copies of each of its documents. The integer part of
that rate is taken deterministically. The fractional part is sampled with the cube method, balancing on both
the source's word count and its document count. The flight phase runs on blocks of bounded size; undecided
documents are pooled and rerun until at most two per source remain for the landing phase.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.sql import array, double, named_columns
from starcast.llm.corpus import (
    ROW_KEY,
    TEXT,
    select_keyed_rows,
    stored,
    materialize_group_counts,
    with_row_key,
)
from starcast.llm.cube import run_flight_phase, run_landing_phase
from starcast.operators.lookup import lookup
from starcast.operators.ranking import with_position
from starcast.operators.skew import NO_SKEW

WORD_COUNT = rf"bigint(regexp_count({TEXT}, r'[^\x20\x09-\x0D]+'))"


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, with sources in code point order and nulls last."""
    sources = with_position(
        docs.selectExpr("string(source) AS source").distinct(),
        F.asc_nulls_last("source"),
    )
    weight_expr = f"{array(map(double, pattern))}[int((position - 1) % {len(pattern)})]"
    return sources.selectExpr("source", f"{weight_expr} AS weight")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_documents: int = 1024,
) -> DataFrame:
    """Compute how many copies of each document to sample so that per-source word counts follow ``weights``.

    ``weights`` has ``source`` and ``weight`` columns. A budget of ``share`` times the total word count is
    split across sources by weight. Each target is capped at ``max_repeats`` times the source's size, and the
    excess is redistributed. Each source ends within half a document of its target, usually one of its smallest.
    The sample depends only on the rows, the seed and the block size, not on row order or partitioning.

    Returns one row per input row: ``doc_id``, ``size`` (word count, split on ASCII whitespace),
    ``source_size``, the source's ``target``, ``taken`` (words sampled), ``copies``, ``source`` and the
    ``checksum`` that completes the row key.

    A null text has size 0, and a null source is treated like any other. A source with no words or no positive
    weight is not sampled; the weights of a source listed twice are summed. Duplicate rows and rows with a null
    id are sampled normally. Long texts are counted on the map side and are never split. Other columns are
    ignored, and empty input produces an empty result.
    """
    if share < 0 or max_repeats < 1 or block_documents < 8:
        raise ValueError(
            "share must be at least 0, max_repeats at least 1 and block_documents at least 8"
        )
    doc_sizes = stored(
        with_row_key(docs, source="string(source)", size=WORD_COUNT),
        words="coalesce(sum(size), 0)",
    )
    # Decimal sums are order-independent, so reruns produce identical targets.
    source_weights = weights.groupBy("source").agg(
        *named_columns(weight="sum(CAST(greatest(weight, 0) AS DECIMAL(28, 12)))")
    )
    source_totals = doc_sizes.frame.groupBy("source").agg(
        *named_columns(n="count(*)", source_size="sum(size)")
    )
    sources, skew = materialize_group_counts(
        lookup(source_totals, stored(source_weights, "source"), skew=NO_SKEW), "source"
    )

    words_per_weight = _solve_words_per_weight(
        sources.frame, share * doc_sizes.totals["words"], max_repeats
    )
    target_expr = f"IF(weight > 0, least({double(words_per_weight)} * double(weight), {max_repeats} * source_size), 0D)"
    rate_expr = "coalesce(try_divide(target, source_size), 0D)"
    rows = lookup(
        doc_sizes.frame,
        sources.select("n", "source_size", target=target_expr),
        skew=skew,
    )
    sampled_df = _sample_copy_counts(
        rows.selectExpr("*", f"{rate_expr} AS copies"), seed, block_documents
    )
    result_exprs = ("bigint(copies) * size AS taken", "int(copies) AS copies")
    return sampled_df.selectExpr(
        "doc_id", "size", "source_size", "target", *result_exprs, "source", "checksum"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document as many times as ``plan`` specifies, numbering copies from 1 in a trailing ``copy`` column.

    An existing ``copy`` column is replaced. Rows with the same id, text and source are all emitted as
    copies of one representative row. Null and empty texts are replicated like any others.
    """
    join_keys = [*ROW_KEY, "source"]
    copy_counts = (
        plan.where("copies > 0")
        .groupBy(*join_keys)
        .agg(*named_columns(copies="int(sum(copies))"))
    )
    rows = select_keyed_rows(docs).selectExpr("*", "string(original.source) AS source")
    # The join and the window share one shuffle of the texts, and a struct key makes the join null-safe.
    key_expr = f"struct({', '.join(join_keys)}) AS identity"
    joined_df = rows.selectExpr(key_expr, "original").join(
        copy_counts.selectExpr(key_expr, "copies").hint("merge"), "identity"
    )
    row_number_expr = "row_number() OVER (PARTITION BY identity ORDER BY xxhash64(string(original))) AS twin"
    replicated_df = (
        joined_df.selectExpr("*", row_number_expr)
        .where("twin = 1")
        .selectExpr("*", "explode(sequence(1, copies)) AS copy")
    )
    passthrough_cols = [
        F.col("original")[name].alias(name)
        for name in docs.columns
        if name.lower() != "copy"
    ]
    return replicated_df.select(*passthrough_cols, "copy")


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_repeats: int
) -> float:
    """Find the words per unit of weight by water-filling: raise it until the uncapped sources use the remaining budget."""
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = f"{double(words_per_weight)} * double(weight) >= {max_repeats} * source_size"
        aggregates = named_columns(
            n_full=f"count_if({is_capped})",
            spent=f"coalesce(sum(IF({is_capped}, {max_repeats} * source_size, 0)), 0)",
            open_weight=f"double(sum(IF({is_capped}, 0, weight)))",
        )
        stats = sources.where("weight > 0").agg(*aggregates).first()
        if not stats.open_weight or stats.n_full <= n_capped:
            return words_per_weight
        words_per_weight = (budget - stats.spent) / stats.open_weight
        n_capped = stats.n_full


def _sample_copy_counts(rows: DataFrame, seed: int, block_documents: int) -> DataFrame:
    """Round ``copies`` to integers with the cube method. ``n`` is an upper bound on each source's undecided rows."""
    decided_dfs = []
    while True:
        n_blocks = F.expr(f"ceil(n / {block_documents})")
        row_hash = F.expr(
            f"xxhash64(doc_id, checksum, source, {seed}L, {len(decided_dfs)})"
        )
        bucketed_df = rows.withColumns(
            {"lot": row_hash, "blocks": n_blocks, "block": F.pmod(row_hash, n_blocks)}
        )
        flight_result = stored(
            bucketed_df.groupBy("source", "block").applyInArrow(
                _run_block_flight_phase, bucketed_df.schema.toNullable()
            ),
            in_flight="count_if(copies != floor(copies))",
        )
        decided_dfs.append(flight_result.frame.where("copies = floor(copies)"))
        if not flight_result.totals["in_flight"]:
            return reduce(DataFrame.unionByName, decided_dfs)
        rows = flight_result.frame.where("copies != floor(copies)").withColumn(
            "n", F.expr("2 * blocks")
        )


def _run_block_flight_phase(block: pa.Table) -> pa.Table:
    block = block.sort_by(
        [("size", "descending"), ("lot", "ascending"), ("copies", "ascending")]
    )
    sizes = block["size"].to_numpy()
    probabilities, base_copies = np.modf(block["copies"].to_numpy())
    probabilities = run_flight_phase(
        probabilities, sizes, np.random.default_rng(abs(block["lot"][0].as_py()))
    )
    if block["blocks"][0].as_py() == 1:
        probabilities = run_landing_phase(probabilities, sizes)
    return block.set_column(
        block.schema.get_field_index("copies"),
        "copies",
        pa.array(base_copies + probabilities),
    )
