"""Pack many binary-keyed counters into each row, which is far cheaper in Spark than one row each.

Each row belongs to a ``bucket`` and holds the concatenated ``keys``, their ``sizes`` as 32-bit
integers and their ``counts`` as 64-bit integers. Packing is vectorized across rows, so its cost
does not depend on the number of buckets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from palaver.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    find_run_offsets,
)
from palaver.llm.tasks import Batches

PACKED_COUNTS_SCHEMA = "bucket bigint, keys binary, sizes binary, counts binary"

_KEYS_PER_ROW = 256
# Aggregate once more than this many counters are buffered, to bound memory use for hot keys.
_MAX_BUFFERED = 1 << 20


def packed(buckets: np.ndarray, keys: pa.Array, counts: np.ndarray) -> list:
    """Pack counters into ``PACKED_COUNTS_SCHEMA`` columns. Adjacent counters of a bucket share a row."""
    data, key_offsets = flatten_bytes(keys)
    row_offsets = find_run_offsets(buckets, np.arange(len(buckets)) // _KEYS_PER_ROW)
    packed_sizes, packed_counts = (
        to_binary_array(values, row_offsets)
        for values in (np.diff(key_offsets).astype(np.int32), np.int64(counts))
    )
    return [
        buckets[row_offsets[:-1]],
        to_binary_array(data, key_offsets[row_offsets]),
        packed_sizes,
        packed_counts,
    ]


def sum_bucket_counts(batches: Batches) -> tuple[int, pa.Array, np.ndarray]:
    """Aggregate one bucket's rows, returning the bucket, its distinct keys and their total counts."""
    keys, counts = [], []
    for batch in batches:
        key_bytes, size_bytes, count_bytes = (
            flatten_bytes(batch[name])[0] for name in ("keys", "sizes", "counts")
        )
        keys.append(
            to_binary_array(key_bytes, sizes_to_offsets(size_bytes.view(np.int32)))
        )
        counts.append(count_bytes.view(np.int64))
        if sum(map(len, counts[1:])) > _MAX_BUFFERED:
            keys, counts = ([merged] for merged in _merged(keys, counts))
    return batch["bucket"][0].as_py(), *_merged(keys, counts)


def _merged(
    keys: list[pa.Array], counts: list[np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    encoded = pa.concat_arrays(keys).dictionary_encode()
    sums = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(sums, encoded.indices.to_numpy(), np.concatenate(counts))
    return encoded.dictionary, sums
