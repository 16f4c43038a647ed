"""Exact deduplication against a minimal perfect hash index of previously seen digests.

The distinct SHA-256 digests of a reference corpus (``history``) are partitioned into shards, each with
its own perfect hash function. A slot stores the full digest, used to reject keys that are not in the
index, and the row key of the canonical document, the one that is kept. A document is a duplicate if its
digest is found and its bytes equal the canonical document's. Unmatched documents are indexed and
deduplicated among themselves.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starcast.functions.sql import named_columns
from starcast.llm.corpus import (
    ROW_KEY,
    attach,
    select_keyed_rows,
    select_keyed_texts,
    stored,
    materialize_group_counts,
    with_group_aggregates,
)
from starcast.llm.perfect_hash import PerfectHash
from starcast.llm.words import Texts
from starcast.operators.lookup import Dimension
from starcast.operators.skew import SALT_COLUMN
from starcast.session import get_shuffle_partitions
from starcast.sources.store import Store, Version

DIGEST = "unhex(sha2(body, 256))"
DIGESTS_PER_SHARD = 100_000

_KEEP_KEY = ("keep_id", "keep_checksum")
_SHARD_SCHEMA = "shard INT, levels ARRAY<INT>, bits BINARY, digests BINARY, keep_id ARRAY<BIGINT>, keep_checksum ARRAY<INT>"
_LOOKUP_RESULT_SCHEMA = (
    "doc_id BIGINT, checksum INT, digest BINARY, keep_id BIGINT, keep_checksum INT"
)


@dataclass(frozen=True)
class DigestIndex:
    """Perfect hash index of a corpus: a table with one row per shard, and the texts its row keys reference."""

    shards: int
    table: DataFrame
    texts: DataFrame

    @classmethod
    def build(cls, history: DataFrame) -> "DigestIndex":
        """Index documents. Among identical texts the largest id is canonical; rows with a null id are skipped."""
        texts = select_keyed_texts(history)
        return cls.from_digests(
            _compute_digests(texts).where("doc_id IS NOT NULL"), texts
        )

    @classmethod
    def from_digests(cls, rows: Dimension, texts: DataFrame) -> "DigestIndex":
        """Index rows of ``texts`` using their precomputed digests."""
        num_shards = max(
            math.ceil(rows.size.rows / DIGESTS_PER_SHARD),
            8 * get_shuffle_partitions(texts.sparkSession),
        )
        canonical_df = rows.frame.groupBy("digest").agg(
            *named_columns(winner="max(struct(doc_id, checksum))")
        )
        sharded_df = canonical_df.selectExpr(
            _shard_expr(num_shards), "digest", "winner.*"
        )
        return cls(
            num_shards,
            stored(
                sharded_df.groupBy("shard").applyInArrow(_build_shard, _SHARD_SCHEMA)
            ).frame,
            texts,
        )

    def save(self, store: Store) -> Version:
        """Publish the index so that later batches can be deduplicated against it. The texts are not copied."""
        layout_df = store.spark.range(1).selectExpr(f"{self.shards} AS shards")
        return store.publish({"digest_shards": self.table, "digest_layout": layout_df})

    @classmethod
    def load(cls, version: Version, history: DataFrame) -> "DigestIndex":
        """Load a saved index. ``history`` must contain at least the index's canonical documents."""
        return cls(
            version.read("digest_layout").first().shards,
            version.read("digest_shards"),
            select_keyed_texts(history),
        )

    def locate(self, rows: DataFrame) -> DataFrame:
        """Add the canonical row key for each row's digest, or nulls if not found. Hot shards are salted across tasks."""
        sharded_df = rows.selectExpr(_shard_expr(self.shards), *ROW_KEY, "digest")
        _, skew = materialize_group_counts(
            sharded_df.groupBy("shard").agg(*named_columns(n="count(*)")), "shard"
        )
        group_cols = ["shard"] if skew.hot is None else ["shard", SALT_COLUMN]
        probes_df = skew.salt(sharded_df, ["shard"])
        shards_df = skew.replicate(self.table, ["shard"])
        return (
            probes_df.groupBy(*group_cols)
            .cogroup(shards_df.groupBy(*group_cols))
            .applyInArrow(_probe_shard, _LOOKUP_RESULT_SCHEMA)
        )


def find_exact_duplicates(
    docs: DataFrame, history: DigestIndex | None = None
) -> DataFrame:
    """Group documents with byte-identical texts and select the canonical document of each group.

    If a text is already in ``history``, the document there is canonical. Otherwise the largest id is
    kept. Without ``history``, the documents are looked up in an index built from ``docs`` itself.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size`` (the number of rows in ``docs``
    with that text), ``kept``, ``text_sha256`` and the ``checksum`` that completes the row key.

    A null text is treated as empty. A row with a null id forms its own group and is kept, with a null
    ``keep_id``. Duplicate rows are all counted and get the same result. Long texts are hashed and
    compared in full, within the JVM. Other columns are ignored, and empty input gives an empty result.
    """
    texts = select_keyed_texts(docs)
    digests = _compute_digests(texts)
    unmatched = digests.where("doc_id IS NOT NULL")
    matched_dfs = []
    while True:
        index = history or DigestIndex.from_digests(unmatched, texts)
        verified = _verify_byte_equality(
            stored(index.locate(unmatched.frame)).frame,
            texts,
            index,
            own=history is None,
        )
        matched_dfs.append(verified.frame.where("member"))
        if not verified.totals["strangers"]:
            break
        # Once the documents have been checked against their own index, only hash collisions remain unmatched.
        unmatched = verified.where("NOT member", verified.totals["strangers"])
        history = None

    grouped_df = with_group_aggregates(
        reduce(DataFrame.unionByName, matched_dfs), _KEEP_KEY
    )
    null_id_df = digests.frame.where("doc_id IS NULL").selectExpr(
        "*", "1L AS n", "true AS kept"
    )
    return grouped_df.unionByName(null_id_df, allowMissingColumns=True).selectExpr(
        "doc_id",
        "keep_id",
        "n AS group_size",
        "kept",
        "lower(hex(digest)) AS text_sha256",
        "checksum",
    )


def drop_exact_duplicates(
    docs: DataFrame, history: DigestIndex | None = None
) -> DataFrame:
    """Return the documents kept by ``find_exact_duplicates``, with all columns. Duplicate rows are kept once."""
    duplicate_keys_df = stored(
        find_exact_duplicates(docs, history).where("NOT kept").select(*ROW_KEY)
    ).frame
    canonical_df = select_keyed_rows(docs).join(
        duplicate_keys_df.hint("merge"), list(ROW_KEY), "left_anti"
    )
    row_number_expr = "row_number() OVER (PARTITION BY doc_id, checksum ORDER BY xxhash64(string(original))) AS copy"
    return (
        canonical_df.selectExpr("*", row_number_expr)
        .where("copy = 1 OR doc_id IS NULL")
        .select("original.*")
    )


def _compute_digests(texts: DataFrame) -> Dimension:
    return stored(texts.selectExpr(*ROW_KEY, f"{DIGEST} AS digest"))


def _shard_expr(num_shards: int) -> str:
    return f"int(pmod(xxhash64(digest), {num_shards})) AS shard"


def _verify_byte_equality(
    answers: DataFrame, texts: DataFrame, index: DigestIndex, own: bool
) -> Dimension:
    """Add ``member``: whether the row's text is byte-identical to its canonical document's.

    If ``own`` is true, the index was built from these rows, and its canonical rows are flagged as ``kept``.
    """
    flagged_df = answers.selectExpr(
        "*", f"{own} AND doc_id <=> keep_id AND checksum <=> keep_checksum AS kept"
    )
    candidates_df = flagged_df.where("keep_id IS NOT NULL AND NOT kept")
    group_counts, skew = materialize_group_counts(
        candidates_df.groupBy(*_KEEP_KEY).agg(*named_columns(n="count(*)")), *_KEEP_KEY
    )
    canonical_keys_df = group_counts.frame.select(*_KEEP_KEY).toDF(*ROW_KEY)
    if own:
        candidate_texts = canonical_texts = _fetch_texts(
            candidates_df.select(*ROW_KEY).union(canonical_keys_df), texts
        )
    else:
        candidate_texts = _fetch_texts(candidates_df.select(*ROW_KEY), texts)
        canonical_texts = _fetch_texts(canonical_keys_df, index.texts)

    canonical_dim = Dimension(
        canonical_texts.frame.toDF(*_KEEP_KEY, "body"), _KEEP_KEY, canonical_texts.size
    )
    joined_df = attach(
        attach(candidates_df, candidate_texts).withColumnRenamed("body", "claimed"),
        canonical_dim,
        skew=skew,
    )
    verified_df = joined_df.selectExpr(
        *flagged_df.columns, "claimed <=> body AS member"
    )
    non_candidates_df = flagged_df.where("keep_id IS NULL OR kept").selectExpr(
        "*", "kept AS member"
    )
    return stored(
        verified_df.unionByName(non_candidates_df), strangers="count_if(NOT member)"
    )


def _fetch_texts(keys: DataFrame, texts: DataFrame) -> Dimension:
    matched_df = texts.join(keys.hint("merge"), list(ROW_KEY), "left_semi")
    return stored(matched_df.dropDuplicates(list(ROW_KEY)), *ROW_KEY)


def _digests_to_keys(digests: pa.Array) -> np.ndarray:
    return Texts.of(digests).data.view("<u8").reshape(-1, 4)


def _build_shard(winners: pa.Table) -> pa.Table:
    keys = _digests_to_keys(winners["digest"].combine_chunks())
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    return pa.table(
        {
            "shard": winners["shard"][:1],
            "levels": pa.array([perfect_hash.levels], pa.list_(pa.int32())),
            "bits": [perfect_hash.bits],
            "digests": [keys[slot_order].tobytes()],
            "keep_id": [winners["doc_id"].to_numpy()[slot_order]],
            "keep_checksum": [winners["checksum"].to_numpy()[slot_order]],
        }
    )


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    slots = pa.nulls(len(probes), pa.int64())
    if len(probes) and len(shard):
        keys = _digests_to_keys(probes["digest"].combine_chunks())
        candidate_slots = PerfectHash(
            shard["levels"][0].as_py(), shard["bits"][0].as_py()
        ).slots(keys)
        slots = pa.array(
            candidate_slots,
            mask=(
                _digests_to_keys(shard["digests"].combine_chunks())[candidate_slots]
                != keys
            ).any(axis=1),
        )
    canonical_keys = {
        name: shard[name].combine_chunks().flatten().take(slots) for name in _KEEP_KEY
    }
    return pa.table(
        {**{name: probes[name] for name in (*ROW_KEY, "digest")}, **canonical_keys}
    )
