"""Store a tokenised corpus as ORC files for use by a training job.

Documents are range-partitioned by id into *shards*, and each shard is one file sorted by id.
ORC stores the token ids with integer run-length encoding, in stripes that tasks can read in
parallel. Within a stripe, a row index and a Bloom filter on ``doc_id`` let readers skip irrelevant
row groups.

Each file stores only shard-relative offsets. An index table with one row per shard holds the global start
offsets, so the corpus is tokenised and written in a single pass, and lookups open only the relevant files.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.sql import named_columns
from starcast.llm.arrays import flatten_lists, lengths_to_offsets
from starcast.llm.corpus import TEXT
from starcast.llm.token_ids import Vocabulary, encode_in_order
from starcast.operators.lookup import Dimension, lookup
from starcast.operators.skew import NO_SKEW
from starcast.sources.store import Store, Version

_FILES, _SHARDS = "tokens", "shards"
_STORAGE_SCHEMA = (
    "doc_id BIGINT, offset BIGINT, n_tokens BIGINT, ids ARRAY<INT>, shard INT"
)


@dataclass(frozen=True)
class OrcLayout:
    """ORC layout settings: stripe size, row index stride and Bloom filter false positive rate."""

    stripe_bytes: int = 2**24
    index_rows: int = 1000
    false_hits: float = 0.01

    def options(self) -> dict[str, str | int | float]:
        """Return the options for Spark's ORC writer."""
        return {
            "compression": "zstd",
            "orc.stripe.size": self.stripe_bytes,
            # By default the stripe size is checked only every 5,000 rows, which can be hundreds of megabytes.
            "orc.rows.between.memory.checks": 1,
            "orc.row.index.stride": self.index_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.false_hits,
        }


@dataclass(frozen=True)
class TokenFiles:
    """The token files of one store version, whose ``notes`` record the vocabulary digest and the end token id.

    All read methods return ``doc_id``, ``start`` (the token count of all preceding documents), ``n_tokens`` and ``ids``.
    """

    version: Version

    @property
    def path(self) -> str:
        """The directory containing the ORC files."""
        return f"{self.version.path}/{_FILES}"

    @property
    def shards(self) -> Dimension:
        """The ``shard`` index, with ``files``, ``first_id``, ``last_id``, ``n_docs``, ``n_tokens`` and ``start``."""
        return Dimension.stored(self.version, _SHARDS, "shard")

    def read(self) -> DataFrame:
        """Read all documents."""
        return self._with_starts(self._scan([self.path]))

    def documents(self, doc_ids: Sequence[int]) -> DataFrame:
        """Read documents by id. Other shards are pruned, and statistics and Bloom filters skip most row groups."""
        requested_ids = F.lit(list(doc_ids)).cast("ARRAY<BIGINT>")
        candidates_df = self._scan_shards(
            F.exists(
                requested_ids,
                lambda doc_id: doc_id.between(F.col("first_id"), F.col("last_id")),
            )
        )
        return self._with_starts(
            candidates_df.where(F.col("doc_id").isin(list(doc_ids)))
        )

    def span(self, start: int, stop: int) -> DataFrame:
        """Read the token ids at corpus offsets ``[start, stop)``, trimming the first and last documents to the range."""
        overlap_sql = (
            f"start < {stop}L AND start + n_tokens > {start}L AND {start < stop}"
        )
        start_sql = f"greatest(start, {start}L)"
        end_sql = f"least(start + n_tokens, {stop}L)"
        overlapping_df = self._with_starts(
            self._scan_shards(F.expr(overlap_sql))
        ).where(overlap_sql)
        slice_sql = (
            f"slice(ids, int({start_sql} - start) + 1, int({end_sql} - {start_sql}))"
        )
        return overlapping_df.select(
            "doc_id",
            *named_columns(
                start=start_sql, n_tokens=f"{end_sql} - {start_sql}", ids=slice_sql
            ),
        )

    def _scan_shards(self, predicate: Column) -> DataFrame:
        shards = self.shards.frame.where(predicate).collect()
        return self._scan(
            [f"{self.path}/{name}" for shard in shards for name in shard.files]
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.version.spark.createDataFrame([], _STORAGE_SCHEMA)
        return self.version.spark.read.schema(_STORAGE_SCHEMA).orc(list(paths))

    def _with_starts(self, df: DataFrame) -> DataFrame:
        joined_df = lookup(df, self.shards.select(shard_start="start"), skew=NO_SKEW)
        return joined_df.selectExpr(
            "doc_id", "shard_start + offset AS start", "n_tokens", "ids"
        )


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    store: Store,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> TokenFiles:
    """Tokenise each ``text`` in full, append ``end_id``, and commit the token ids in ascending ``doc_id`` order.

    A null or empty text yields only ``end_id``, and invalid UTF-8 bytes are decoded as replacement
    characters. A long text is not split across rows and needs about twenty times its size in task memory.
    Null ids sort first. Duplicate rows are kept, and rows with the same id are ordered by a hash of their
    text. Other columns are ignored, and an empty input produces an empty set of files.
    """
    texts_df = docs.select(
        *named_columns(
            doc_id="bigint(doc_id)",
            body=f"make_valid_utf8({TEXT})",
            origin="spark_partition_id()",
        )
    )
    # Exact duplicates are interchangeable, so the source partition id can act as a salt to spread them across shards.
    sort_keys = ("doc_id", F.xxhash64("body"), "origin")
    sorted_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    encoded_df = encode_in_order(sorted_df, vocabulary, end_id).selectExpr(
        "*", "spark_partition_id() AS shard"
    )

    files = TokenFiles(store.begin())
    # Avoid partitionBy on shard: Spark would sort the rows again, and lose their order whenever that sort spills.
    encoded_df.write.options(**layout.options()).orc(files.path)
    shard_stats = named_columns(
        first_id="min(doc_id)",
        last_id="max(doc_id)",
        n_docs="count(*)",
        n_tokens="sum(n_tokens)",
    )
    shards_df = (
        files._scan([files.path])
        .groupBy("shard")
        .agg(*named_columns(files="collect_set(_metadata.file_name)"), *shard_stats)
    )
    files.version.write(
        {
            _SHARDS: shards_df.selectExpr(
                "*", "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS start"
            )
        }
    )
    files.version.notes.update(vocabulary=vocabulary.digest, end_id=end_id)
    store.commit(files.version)
    return files


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, the CRC-32 of the ids packed as little-endian 32-bit integers."""
    passthrough_df = tokens.drop("ids")

    def compute_checksums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lengths = flatten_lists(batch["ids"])
            packed = ids.to_numpy().astype("<i4", copy=False)
            checksums = [
                crc32(packed[start:end])
                for start, end in pairwise(lengths_to_offsets(lengths).tolist())
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    return tokens.mapInArrow(
        compute_checksums,
        passthrough_df.selectExpr("*", "0L AS ids_crc32").schema.toNullable(),
    )
