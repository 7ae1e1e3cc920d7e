"""Corpus storage as compressed blocks of whole documents, for multi-pass operators.

Blocks are persisted in the shared directory, so positions within a block are stable across passes
and task retries. Passes exchange only fingerprints and positions, and each block emits a
fingerprint once, regardless of how many of its documents contain it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.quoting import quote_identifier
from rollbook.llm.arrays import changes, find_runs
from rollbook.llm.exchange import (
    MESSAGES_SCHEMA,
    Exchange,
    Records,
    make_duplicate_key_combiner,
)
from rollbook.llm.tasks import checkpoint_and_cleanup, split_batch, with_library_shipped
from rollbook.llm.texts import Texts

BLOCK_BYTES = 2 << 20

# Bytes of text per fingerprint bucket. This bounds the size of each bucket.
BUCKET_BYTES = 8 << 20

# A fingerprint is a bucket index followed by this many additional bits.
FINGERPRINT_BITS = 31

MAX_RANK = np.iinfo(np.int64).max
MAX_COUNT = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class Block:
    """A decoded block. `ranks` holds document ids (MAX_RANK if null), `rows` non-text columns."""

    address: int
    ranks: np.ndarray
    texts: Texts
    rows: pa.StructArray

    @classmethod
    def decode(cls, address: int, content: pa.Buffer) -> "Block":
        options = pa.ipc.IpcReadOptions(use_threads=False)
        batch = pa.ipc.open_stream(content, options=options).read_next_batch()
        ranks = pc.fill_null(batch["id"], MAX_RANK).to_numpy()
        return cls(address, ranks, Texts.of(batch["text"]), batch["row"])

    def signed(self, **fields: np.ndarray) -> Records:
        """Tag records with this block's address in a `block` field, used to route replies."""
        return {**fields, "block": np.full(len(fields["to"]), self.address, np.uint32)}


@dataclass(frozen=True)
class Corpus:
    """A corpus persisted as blocks. `addresses` is the exclusive upper bound on block addresses."""

    blocks: DataFrame
    row_type: StructType
    addresses: int
    buckets: int

    @classmethod
    def store(cls, docs: DataFrame, id_column: str, text_column: str) -> "Corpus":
        passthrough_columns = [
            quote_identifier(name) for name in docs.drop(text_column).columns
        ]
        input_df = with_library_shipped(docs).select(
            F.col(quote_identifier(id_column)).cast("bigint").alias("id"),
            F.col(quote_identifier(text_column)).cast("string").alias("text"),
            F.struct(*passthrough_columns).alias("row"),
        )
        block_bytes = BLOCK_BYTES
        encoded_df = checkpoint_and_cleanup(
            input_df.mapInArrow(
                lambda batches: _encode_blocks(batches, block_bytes),
                "task bigint, number bigint, size bigint, content binary",
            )
        )
        stats = encoded_df.agg(
            F.max("task") + 1, F.max("number") + 1, F.sum("size")
        ).first()
        num_tasks, blocks_per_task, total_bytes = (value or 1 for value in stats)
        blocks_df = encoded_df.selectExpr(
            f"number * {num_tasks} + task AS address", "content"
        )
        return cls(
            blocks_df,
            input_df.schema["row"].dataType,
            num_tasks * blocks_per_task,
            -(-total_bytes // BUCKET_BYTES),
        )

    def scan(
        self,
        block_fn: Callable[..., pa.Table],
        schema: str | StructType,
        *inbox_dfs: DataFrame,
    ) -> DataFrame:
        """Apply `block_fn(block, *inboxes)` to every block and return the resulting rows.

        Each DataFrame in `inbox_dfs` has one (address, list) row per block with incoming messages,
        and is left-joined to the blocks.
        """
        joined_df = self.blocks
        for index, inbox_df in enumerate(inbox_dfs):
            inbox_column = f"inbox_{index}"
            joined_df = joined_df.join(
                inbox_df.toDF("address", inbox_column).hint("merge"), "address", "left"
            )
            joined_df = joined_df.withColumn(
                inbox_column, F.coalesce(inbox_column, F.array())
            )

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for address, content, *inboxes in zip(*batch.columns, strict=True):
                    block = Block.decode(address.as_py(), content.as_buffer())
                    yield from block_fn(
                        block, *(inbox.values for inbox in inboxes)
                    ).to_batches()

        return joined_df.mapInArrow(process_batches, schema)

    def extend(
        self, block_fn: Callable[..., dict], columns_ddl: str, *inbox_dfs: DataFrame
    ) -> DataFrame:
        """Return the non-text columns plus those in `columns_ddl`, as computed by `block_fn`."""
        added_schema = StructType.fromDDL(columns_ddl)
        schema = StructType([*added_schema]).add("row", self.row_type)
        result_df = self.scan(
            lambda block, *inboxes: pa.table(
                {**block_fn(block, *inboxes), "row": block.rows}
            ),
            schema,
            *inbox_dfs,
        )
        passthrough_columns = (
            name
            for name in self.row_type.names
            if name.lower() not in added_schema.names
        )
        return result_df.select(
            *(quote_identifier("row", name) for name in passthrough_columns),
            *added_schema.names,
        )


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 1), use_threads=False)
    chunks = (
        chunk for batch in batches for chunk in split_batch(batch, "text", block_bytes)
    )
    for index, chunk in enumerate(chunks):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
            writer.write_batch(chunk)
        yield pa.record_batch(
            {
                "task": [TaskContext.get().partitionId()],
                "number": [index],
                "size": [chunk["text"].nbytes],
                "content": [sink.getvalue().to_pybytes()],
            }
        )


def to_fingerprints(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Reduce hashes to the bits needed for a corpus of this size, preserving their order."""
    high = hashes >> 32
    low = hashes & np.uint64(0xFFFFFFFF)
    scaled = high * np.uint64(num_buckets) + (low * np.uint64(num_buckets) >> 32)
    return scaled >> (32 - FINGERPRINT_BITS)


def get_bucket(fingerprint: np.ndarray) -> np.ndarray:
    return fingerprint >> FINGERPRINT_BITS


@dataclass(frozen=True)
class Census:
    """Computes corpus-wide hash frequencies and sends each block the counts for its hashes.

    Hashes are counted by fingerprint, so counts are consistent across blocks and never too low,
    but collisions inflate about one in a thousand. A count of 1 guarantees that a hash is unique.
    A hash that occurs in thousands of blocks may be reported as MAX_COUNT.
    """

    buckets: int
    reports: Exchange
    replies: Exchange

    @classmethod
    def of(cls, corpus: Corpus) -> "Census":
        return cls(
            corpus.buckets,
            Exchange.among(corpus.buckets, key="u8", count="u4", block="u4"),
            Exchange.among(corpus.addresses, key="u8", count="u4"),
        )

    def take(self, corpus: Corpus, hash_fn: Callable[[Block], np.ndarray]) -> DataFrame:
        """Count hashes across all blocks and return an inbox DataFrame for `Corpus.scan`."""
        partial_counts_df = corpus.scan(
            lambda block: self._report(block, hash_fn(block)), MESSAGES_SCHEMA
        )
        combiner = make_duplicate_key_combiner("key", "count", MAX_COUNT)
        return self.replies.inboxes(
            checkpoint_and_cleanup(
                self.reports.reduce(partial_counts_df, self._totals, combiner)
            )
        )

    def counts(self, hashes: np.ndarray, inbox: pa.Array) -> np.ndarray:
        """Look up the corpus-wide count of each of a block's hashes in that block's inbox."""
        duplicates = self.replies.unpack(inbox)
        if not len(duplicates["key"]):
            return np.ones(len(hashes), np.uint32)
        indices = pc.index_in(
            to_fingerprints(hashes, self.buckets), pa.array(duplicates["key"])
        )
        return pc.fill_null(pa.array(duplicates["count"]).take(indices), 1).to_numpy()

    def _report(self, block: Block, hashes: np.ndarray) -> pa.Table:
        keys = np.sort(to_fingerprints(hashes, self.buckets))
        starts, counts = find_runs(changes(keys))
        keys = keys[starts]
        return self.reports.pack(
            block.signed(to=get_bucket(keys), key=keys, count=counts)
        )

    def _totals(self, reports: Records) -> pa.Table:
        order = np.argsort(reports["key"])
        starts, lengths = find_runs(changes(reports["key"][order]))
        totals = np.add.reduceat(reports["count"][order], starts, dtype=np.int64)
        totals = np.repeat(np.minimum(totals, MAX_COUNT), lengths)
        duplicate_indices = order[totals > 1]
        return self.replies.pack(
            {
                "to": reports["block"][duplicate_indices],
                "key": reports["key"][duplicate_indices],
                "count": totals[totals > 1],
            }
        )
