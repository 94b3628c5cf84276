"""A minimal acyclic finite-state transducer from words to token ids (Mihov and Maurel, 2001).

Each arc consumes one byte and emits the longest common prefix of the remaining ids of all words
reachable through it. A final state emits the rest of its word's ids. Because ids are emitted as
early as possible, words with a common suffix usually share states, which are stored only once.

The transducer is stored as a single-row Arrow IPC file whose arrays are read without copying::

    arcs     state * 256 + byte, ascending; the root is the last state
    targets  target state of each arc
    writes   output index of each arc
    finals   final output index of each state, or -1 for a non-final state
    bounds   offsets of each output in ids
    ids      all distinct outputs, concatenated
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from palaver.llm.arrays import (
    sizes_to_offsets,
    lookup_sorted,
    flatten_bytes,
    concat_ranges,
)


def compile_transducer(
    entries: Mapping[bytes, Sequence[int]], note: str = ""
) -> pa.Buffer:
    """Build and serialize the minimal word-to-ids transducer, storing ``note`` as metadata."""
    words = sorted(entries)
    ids = [tuple(entries[word]) for word in words]
    lcp_lengths = [len(commonprefix(neighbours)) for neighbours in zip(ids, ids[1:])]
    outputs: dict[tuple, int] = {(): 0}
    states: dict[tuple, int] = {}

    def intern_output(output: tuple) -> int:
        return outputs.setdefault(output, len(outputs))

    def build_state(start: int, end: int, n_consumed: int, n_emitted: int) -> int:
        """Build the state reached after the common prefix of ``words[start:end]``; return its id."""
        final, arcs = -1, []
        if start < end and len(words[start]) == n_consumed:
            final, start = intern_output(ids[start][n_emitted:]), start + 1
        for byte, group in groupby(word[n_consumed] for word in words[start:end]):
            group_end = start + len(list(group))
            prefix_len = min(
                lcp_lengths[start : group_end - 1], default=len(ids[start])
            )
            target = build_state(start, group_end, n_consumed + 1, prefix_len)
            arcs.append((byte, target, intern_output(ids[start][n_emitted:prefix_len])))
            start = group_end
        return states.setdefault((final, *arcs), len(states))

    build_state(0, len(words), 0, 0)
    arcs = [
        (256 * state + arc[0], *arc[1:])
        for state, (_, *out_arcs) in enumerate(states)
        for arc in out_arcs
    ]
    keys, targets, arc_outputs = np.array(arcs, np.int64).reshape(-1, 3).T
    arrays = {
        "arcs": keys,
        "targets": targets.astype(np.int32),
        "writes": arc_outputs.astype(np.int32),
        "finals": np.array([final for final, *_ in states], np.int32),
        "bounds": sizes_to_offsets(np.array([len(output) for output in outputs])),
        "ids": np.fromiter(chain.from_iterable(outputs), np.int32),
    }
    columns = {
        name: pa.ListArray.from_arrays([0, len(arr)], arr)
        for name, arr in arrays.items()
    }
    batch = pa.record_batch(columns, metadata={"note": note})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write(batch)
    return sink.getvalue()


class Transducer:
    """A compiled transducer, memory-mapped so that all workers on a machine share its pages."""

    def __init__(self, path: str):
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self.note = batch.schema.metadata[b"note"].decode()
        (
            self._arcs,
            self._targets,
            self._writes,
            self._finals,
            self._bounds,
            self._ids,
        ) = (column.values.to_numpy(zero_copy_only=True) for column in batch.columns)

    @property
    def n_states(self) -> int:
        """The number of states."""
        return len(self._finals)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of known words, their concatenated token ids, and per-word offsets.

        All words advance in lockstep, one byte at a time, and are dropped when no arc matches.
        """
        data, offsets = flatten_bytes(words)
        # Each word has one output slot per byte, plus one for the final output.
        slot_offsets = offsets + np.arange(len(offsets))
        outputs = np.zeros(slot_offsets[-1], np.int32)
        is_known = np.zeros(len(words), bool)
        word_idx = np.arange(len(words))
        pos = offsets[:-1]
        state = np.full(len(words), self.n_states - 1)
        while len(word_idx):
            at_end = pos == offsets[word_idx + 1]
            finished = word_idx[at_end]
            final = self._finals[state[at_end]]
            outputs[slot_offsets[finished + 1] - 1], is_known[finished] = (
                final,
                final >= 0,
            )
            active = np.flatnonzero(~at_end)
            arc = lookup_sorted(
                self._arcs, 256 * state[active].astype(np.int64) + data[pos[active]]
            )
            active, arc = active[arc >= 0], arc[arc >= 0]
            outputs[pos[active] + word_idx[active]] = self._writes[arc]
            word_idx = word_idx[active]
            pos = pos[active] + 1
            state = self._targets[arc]
        outputs *= np.repeat(is_known, np.diff(slot_offsets))
        starts = self._bounds[outputs]
        sizes = self._bounds[outputs + 1] - starts
        return (
            is_known,
            self._ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[slot_offsets],
        )
