"""Shuffle billions of small records at a few bytes each.

A Spark row costs about 20 bytes in a shuffle, several times the size of the text that a
fingerprint represents. Each task therefore packs all its records for one address into a single
compressed message (the `parcel` column), and Spark shuffles the messages.
"""

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import changes, mix, find_runs

Records = dict[str, np.ndarray]

# Runs in a relay task. Writes partial results into the records in place and returns a mask of those
# that any address can now reduce. These are redistributed so that hot keys don't cause skew.
Combiner = Callable[[Records], np.ndarray]

MESSAGES_SCHEMA = "address bigint, relay bigint, parcel binary"

# Maximum number of addresses a task writes to. Above this, messages take multiple hops; otherwise
# they would shrink to single records as the corpus grows.
MAX_FAN_OUT = 1024

# A key is hot if it has at least this many records in a single relay.
CROWD = 64


def take(records: Records, indexer: np.ndarray | slice) -> Records:
    return {name: values[indexer] for name, values in records.items()}


def find_group_leaders(records: Records, key: str, *order_by: str) -> np.ndarray:
    """Map each record to the index of the first in its (address, key) group, by `order_by`."""
    order = np.lexsort([records[name] for name in reversed(("to", key, *order_by))])
    starts, sizes = find_runs(
        changes(records["to"][order]) | changes(records[key][order])
    )
    leaders = np.empty_like(order)
    leaders[order] = np.repeat(order[starts], sizes)
    return leaders


def make_duplicate_key_combiner(key: str, field: str, flag: object) -> Combiner:
    """Build a combiner that sets `field` to `flag` for hot keys.

    Only each group's leader has to carry the flag on to the key's address.
    """
    hot_key_threshold = CROWD

    def combine(records: Records) -> np.ndarray:
        leaders = find_group_leaders(records, key, "block")
        is_hot = np.bincount(leaders)[leaders] >= hot_key_threshold
        records[field][is_hot] = flag
        return is_hot & (leaders != np.arange(len(leaders)))

    return combine


@dataclass(frozen=True)
class Exchange:
    """A shuffle that routes records by their `to` field, a zero-based address.

    `layout` maps each field to its dtype: an integer, or a fixed-size byte array such as "80u1".
    `strides` gives the number of consecutive addresses that one message covers on each hop.
    """

    layout: Mapping[str, np.dtype]
    strides: tuple[int, ...]

    @classmethod
    def among(cls, n_addresses: int, **fields: str) -> "Exchange":
        n_hops = max(1, math.ceil(math.log(max(n_addresses, 1), MAX_FAN_OUT)))
        fan_out = math.ceil(n_addresses ** (1 / n_hops))
        layout = {
            name: np.dtype(dtype) for name, dtype in {"to": "u4", **fields}.items()
        }
        return cls(layout, tuple(fan_out**hop for hop in reversed(range(n_hops))))

    def pack(self, records: Records, hop: int = 0) -> pa.Table:
        """Serialize records to MESSAGES_SCHEMA rows. Ascending input compresses best."""
        addresses = records["to"].astype(np.int64) // self.strides[hop]
        order = np.argsort(addresses, kind="stable")
        starts, lengths = find_runs(changes(addresses[order]))
        columns = [
            _delta_encode(records[name][order].astype(dtype.base, copy=False), starts)
            for name, dtype in self.layout.items()
        ]
        compressor = zstandard.ZstdCompressor(level=1)
        messages = []
        for start, end in zip(
            starts.tolist(), (starts + lengths).tolist(), strict=True
        ):
            parts = [
                values[start:end].tobytes(memory_order)
                for values, memory_order in columns
            ]
            stream = compressor.compressobj(sum(map(len, parts)))
            # Flush a block after each field so that it gets its own entropy coding table.
            compressed = [
                stream.compress(part) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
                for part in parts
            ]
            messages.append(b"".join([*compressed, stream.flush()]))
        return pa.table(
            {
                "address": addresses[order[starts]],
                "relay": _assign_relays(records, order, starts, self.strides[hop]),
                "parcel": pa.array(messages, pa.binary()),
            }
        )

    def unpack(self, messages: Iterable[pa.BinaryScalar]) -> Records:
        decompressor = zstandard.ZstdDecompressor()
        record_size = sum(dtype.itemsize for dtype in self.layout.values())
        parts = {name: [np.empty(0, dtype)] for name, dtype in self.layout.items()}
        for message in messages:
            content = np.frombuffer(
                decompressor.decompress(message.as_buffer()), np.uint8
            )
            count = len(content) // record_size
            for name, dtype in self.layout.items():
                parts[name].append(
                    _delta_decode(content[: count * dtype.itemsize], dtype)
                )
                content = content[count * dtype.itemsize :]
        return {name: np.concatenate(parts.pop(name)) for name in self.layout}

    def reduce(
        self,
        messages: DataFrame,
        reducer: Callable[[Records], pa.Table],
        combiner: Combiner,
    ) -> DataFrame:
        """Call `reducer` once per address with its records. It must return packed messages.

        The records must identify their sender in the `block` field.
        """
        by_address = self._delivered(messages, combiner).groupBy("address")
        return by_address.applyInArrow(
            lambda rows: reducer(self.unpack(rows["parcel"])), MESSAGES_SCHEMA
        )

    def inboxes(self, messages: DataFrame) -> DataFrame:
        """Return (address, inbox), where `inbox` is the list of messages to pass to `unpack`."""
        by_address = self._delivered(messages, None).groupBy("address")
        return by_address.agg(F.collect_list("parcel").alias("inbox"))

    def _delivered(self, messages: DataFrame, combiner: Combiner | None) -> DataFrame:
        """Relay first-hop messages until each holds the records for a single address."""
        for hop in range(1, len(self.strides)):
            messages = self._relayed(messages, hop, combiner)
        return messages

    def _relayed(
        self, messages: DataFrame, hop: int, combiner: Combiner | None
    ) -> DataFrame:
        def relay(rows: pa.Table) -> pa.Table:
            records = self.unpack(rows["parcel"])
            stride = self.strides[hop - 1]
            if combiner:
                mask = combiner(records)
                to = records["to"][mask].astype(np.uint64)
                records["to"][mask] = (
                    to - to % stride + mix(to + records["block"][mask]) % stride
                )
            return self.pack(records, hop)

        return messages.groupBy("address", "relay").applyInArrow(relay, MESSAGES_SCHEMA)


def _assign_relays(
    records: Records, order: np.ndarray, starts: np.ndarray, stride: int
) -> np.ndarray:
    """Assign each message to a relay.

    A range of n addresses has n relays, so a relay receives no more data than an address does. The
    assignment uses an order-independent hash of the records, since a task retry may reorder them.
    """
    if stride == 1:
        return np.zeros(len(starts), np.int64)
    int_columns = (
        values.astype(np.uint64) for values in records.values() if values.ndim == 1
    )
    hashes = np.add.reduceat(mix(sum(map(mix, int_columns)))[order], starts)
    return (hashes % np.uint64(stride)).astype(np.int64)


def _delta_encode(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, str]:
    """Return one row of bytes per value, and the memory order ("C" or "F") to serialize them in.

    Integers are delta-encoded within each message, with bytes grouped by significance.
    """
    if values.ndim == 2:
        return values, "C"
    deltas = values.copy()
    deltas[1:] -= values[:-1]
    deltas[starts] = values[starts]
    return deltas.view(np.uint8).reshape(-1, values.itemsize), "F"


def _delta_decode(content: np.ndarray, kind: np.dtype) -> np.ndarray:
    if kind.shape:
        return content.reshape(-1, kind.itemsize)
    deltas = content.reshape(kind.itemsize, -1).ravel("F").view(kind)
    return deltas.cumsum(dtype=kind)
