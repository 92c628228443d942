"""Vectorized array helpers that process whole batches of texts in a task without looping over bytes or words."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd 64-bit constants: the golden ratio as the polynomial hash base, and the SplitMix64 multipliers.
_BASE = 0x9E3779B97F4A7C15
_MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class SymbolSequence(NamedTuple):
    """A batch of texts flattened into one sequence of symbols (bytes or words)."""

    data: np.ndarray
    # Text i spans bytes offsets[i]:offsets[i + 1] and symbols bounds[i]:bounds[i + 1].
    offsets: np.ndarray
    bounds: np.ndarray
    # Byte range and hash of each symbol.
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def split_batch(
    batch: pa.RecordBatch, max_bytes: int, max_rows: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices with at most ``max_bytes`` of ``text`` each. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(
        pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    )
    start = 0
    while start < batch.num_rows:
        n_rows = max(
            1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
            - 1
            - start,
        )
        n_rows = min(n_rows, max_rows or n_rows)
        yield batch.slice(start, n_rows)
        start += n_rows


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges with the given lengths, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for every ``i``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the range index of each element, given the lengths of consecutive ranges."""
    return np.repeat(np.arange(len(lengths)), lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def numbered(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning the indices and the distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value of each group. Group ids start at 0."""
    min_values = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_values, group_ids, values)
    return min_values


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def byte_symbols(texts: pa.Array) -> SymbolSequence:
    data, offsets = get_bytes_and_offsets(texts)
    positions = np.arange(len(data) + 1)
    return SymbolSequence(
        data,
        offsets,
        offsets,
        positions[:-1],
        positions[1:],
        data.astype(np.uint64) + np.uint64(1),
    )


def word_symbols(texts: pa.Array) -> SymbolSequence:
    """Split texts into word symbols on ASCII whitespace."""
    data, offsets = get_bytes_and_offsets(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    # Hash each word in 8-byte blocks.
    lengths = ends - starts
    n_blocks = (lengths + 7) >> 3
    word_idx = get_parent_indices(n_blocks)
    block_offsets = 8 * concat_ranges(np.zeros_like(n_blocks), n_blocks)
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate((data, np.zeros(8, np.uint8))),
        strides=(1,),
    )
    remaining = lengths[word_idx] - block_offsets
    blocks = uint64_view[starts[word_idx] + block_offsets] << (
        8 * np.maximum(8 - remaining, 0)
    ).astype(np.uint64)
    hashes = np.add.reduceat(
        mix64(mix64(blocks) + remaining.astype(np.uint64)),
        lengths_to_offsets(n_blocks)[:-1],
    )
    return SymbolSequence(
        data, offsets, np.searchsorted(starts, offsets), starts, ends, hashes
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    for multiplier in _MIXERS:
        values = (values ^ (values >> np.uint64(30))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` symbols in O(log ``width``) passes."""
    if len(hashes) < width:
        return hashes[:0]
    ngram_hashes, covered = hashes, 1
    for bit in bin(width)[3:]:
        ngram_hashes = (
            ngram_hashes[:-covered] * np.uint64(pow(_BASE, covered, 2**64))
            + ngram_hashes[covered:]
        )
        covered *= 2
        if bit == "1":
            ngram_hashes = ngram_hashes[:-1] * np.uint64(_BASE) + hashes[covered:]
            covered += 1
    return ngram_hashes * np.uint64(_MIXERS[0])
