"""Shuffle many small integer records as compressed blocks instead of individual rows.

A per-token record costs about 25 bytes and a microsecond as a Spark row, versus about 5 bytes in a
block. Records are stored as the columns of an `int64` matrix whose first row is the key.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from acervo.llm.arrays import mix64
from acervo.llm.corpus import Batches
from acervo.llm.workers import tidy_worker
from acervo.matrices import run_starts

BLOCKS_SCHEMA = "shard long, block binary"
RECORD_BATCH_SIZE = 1 << 19
_HEADER_BYTES = 16

Block = pa.BinaryScalar


def pack(records: np.ndarray) -> bytes:
    """Serialise records into a block, using delta-encoded keys and byte planes to aid compression.

    All-zero planes are omitted. The header stores the shape and a mask of the bits set in each row.
    """
    values = records.astype("<i8", order="C")
    values[0, 1:] -= records[0, :-1]
    header = np.array([*values.shape, *np.bitwise_or.reduce(values, axis=1)], "<i8")
    planes = b"".join(plane.tobytes() for plane in _get_byte_planes(values, header[2:]))
    return header.tobytes() + pa.compress(planes, "zstd", asbytes=True)


def unpack(block: Block) -> np.ndarray:
    buffer = block.as_buffer()
    n_fields, n_records = np.frombuffer(buffer, "<i8", 2)
    records = np.zeros((n_fields, n_records), "<i8")
    bitmasks = np.frombuffer(buffer, "<i8", n_fields, _HEADER_BYTES)
    planes = _get_byte_planes(records, bitmasks)
    decompressed = pa.decompress(
        buffer[_HEADER_BYTES + bitmasks.nbytes :], len(planes) * n_records, "zstd"
    )
    for plane, values in zip(
        planes, np.frombuffer(decompressed, np.uint8).reshape(len(planes), n_records)
    ):
        plane[:] = values
    np.cumsum(records[0], out=records[0])
    return records


def _get_byte_planes(values: np.ndarray, bitmasks: np.ndarray) -> list[np.ndarray]:
    """Return a view of each byte plane of `values` that has bits set in its row's bitmask."""
    byte_view = values.view(np.uint8)
    return [
        byte_view[i // 8, i % 8 :: 8]
        for i in np.flatnonzero(bitmasks.view(np.uint8)).tolist()
    ]


def pack_pairs(records: np.ndarray) -> bytes:
    """Pack records keyed by their first two rows, dictionary-encoding each key component."""
    (first_keys, first_codes), (second_keys, second_codes) = (
        np.unique(keys, return_inverse=True) for keys in records[:2]
    )
    encoded = np.vstack([first_codes * len(second_keys) + second_codes, records[2:]])
    parts = [pack(first_keys[None]), pack(second_keys[None]), pack(encoded)]
    return np.array([len(parts[0]), len(parts[1])], "<i8").tobytes() + b"".join(parts)


def unpack_pairs(
    block: Block, first_of: Callable = np.asarray, second_of: Callable = np.asarray
) -> np.ndarray:
    """Unpack a `pack_pairs` block, mapping the key components with `first_of` and `second_of`."""
    payload = block.as_py()
    first_end, second_end = _HEADER_BYTES + np.cumsum(np.frombuffer(payload, "<i8", 2))
    parts = (
        payload[_HEADER_BYTES:first_end],
        payload[first_end:second_end],
        payload[second_end:],
    )
    (first_keys,), (second_keys,), encoded = (
        unpack(pa.scalar(part, pa.binary())) for part in parts
    )
    first_codes, second_codes = np.divmod(encoded[0], len(second_keys))
    return np.vstack(
        [
            first_of(first_keys)[first_codes],
            second_of(second_keys)[second_codes],
            encoded[1:],
        ]
    )


def hash_partition_keys(keys: np.ndarray, n_partitions: int | np.ndarray) -> np.ndarray:
    """Hash each key to a partition id in `[0, n_partitions)`, uniformly and deterministically."""
    return (mix64(keys.view(np.uint64)) >> np.uint64(32)).view(
        np.int64
    ) * n_partitions >> 32


def iter_record_batches(
    blocks: Iterable[Block], decode: Callable = unpack
) -> Iterator[np.ndarray]:
    """Decode blocks and yield their records in batches of about `RECORD_BATCH_SIZE`."""
    buffered, n_buffered = [], 0
    for records in map(decode, blocks):
        buffered.append(records)
        if (n_buffered := n_buffered + records.shape[1]) >= RECORD_BATCH_SIZE:
            yield np.hstack(buffered)
            buffered, n_buffered = [], 0
    if buffered:
        yield np.hstack(buffered)


def sum_by_key(batches: Iterable[np.ndarray]) -> np.ndarray:
    """Return per-key sums sorted by key. Memory scales with distinct keys, not total records."""
    totals = None
    for records in batches:
        records = records if totals is None else np.hstack([totals, records])
        order = np.argsort(records[0])
        starts = run_starts(records[0][order])
        sums = [np.add.reduceat(values[order], starts) for values in records[1:]]
        totals = np.stack([records[0][order[starts]], *sums])
    return totals


def map_shards(
    blocks: DataFrame,
    shard_fn: Callable[[int, Iterator[tuple]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply `shard_fn` to each shard id and an iterator over its rows, minus the `shard` column.

    Rows within a shard are sorted by the columns between `shard` and `block`.
    """

    def process_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in zip(*batch.columns))
        with tidy_worker():
            for shard_id, shard_rows in groupby(rows, lambda row: row[0].as_py()):
                yield from map(
                    pa.record_batch, shard_fn(shard_id, (row[1:] for row in shard_rows))
                )

    sorted_blocks = blocks.repartition("shard").sortWithinPartitions(
        *blocks.columns[:-1]
    )
    return sorted_blocks.mapInArrow(process_partition, schema)


@dataclass(frozen=True)
class ShardRouter:
    """Routes each record to one of `n_shards` shards, as assigned by `shard_of`.

    Each stage splits records at most `fan_out` ways; otherwise blocks would shrink to single
    records as the corpus grows. Larger shard counts use a multi-stage shuffle.
    """

    n_shards: int
    shard_of: Callable[[np.ndarray], np.ndarray]
    fan_out: int = 4096
    write: Callable[[np.ndarray], bytes] = pack
    read: Callable[[Block], np.ndarray] = unpack

    def send(self, records: np.ndarray) -> dict:
        """Partition records into `BLOCKS_SCHEMA` rows for the first shuffle stage."""
        return self._split(records, self._strides()[0])

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Route the output of `send` through any remaining shuffle stages."""
        for stride in self._strides()[1:]:
            blocks = self._relay(blocks, stride)
        return blocks

    def _relay(self, blocks: DataFrame, stride: int) -> DataFrame:
        def repartition_shard(_: int, rows: Iterator[tuple]) -> Iterator[dict]:
            for records in iter_record_batches((block for (block,) in rows), self.read):
                yield self._split(records[:, np.argsort(records[0])], stride)

        return map_shards(blocks, repartition_shard, BLOCKS_SCHEMA)

    def _strides(self) -> list[int]:
        strides = [1]
        while strides[0] * self.fan_out < self.n_shards:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _split(self, records: np.ndarray, stride: int) -> dict:
        shard_ids = self.shard_of(records) // stride
        order = np.argsort((shard_ids % self.fan_out).astype(np.uint16), kind="stable")
        starts = run_starts(shard_ids[order])
        blocks = [
            self.write(records.take(indices, axis=1))
            for indices in np.split(order, starts)[1:]
        ]
        return {
            "shard": shard_ids[order[starts]],
            "block": pa.array(blocks, pa.binary()),
        }
