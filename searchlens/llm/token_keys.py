"""Encode each token of a text as two integers, without allocating a string per word.

The first integer is the token's hash and the second is its tail; together they identify the token.
Words of up to 15 bytes are encoded losslessly, and longer words use 120 bits of their XXH3 digest.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from searchlens.llm.batches import lengths_to_offsets, find_run_starts

# Sized so that the working arrays for one block fit in the CPU cache.
_BLOCK_BYTES = 1 << 18

_SPACE, _TAB, _RETURN = b" \t\r"
_HEAD_BYTES, _SPELLED_BYTES = 7, 15
_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def compute_token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and tail of each token, and the token count of each text.

    Texts are split on ASCII whitespace, and an empty end-of-text token is appended to each.
    """
    block_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // _BLOCK_BYTES
    )
    blocks = (
        texts[start:end]
        for start, end in pairwise([*find_run_starts(block_ids), len(texts)])
    )
    return tuple(map(np.concatenate, zip(*map(_tokenize, blocks))))


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Append a placeholder word to each text for its end-of-text token.
    empty, placeholder, space = (
        pa.scalar(text, pa.large_binary()) for text in (b"", b".", b" ")
    )
    delimited = pc.binary_join_element_wise(
        empty, texts.cast(pa.large_binary()), placeholder, space
    )
    offsets = np.frombuffer(delimited.buffers()[1], np.int64, len(texts) + 1)
    padding = np.full(16 + -offsets[-1] % 8, _SPACE, np.uint8)
    data = np.append(
        np.frombuffer(delimited.buffers()[2], np.uint8, offsets[-1]), padding
    )
    in_word = (data != _SPACE) & (data - _TAB > _RETURN - _TAB)
    word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = word_bounds[::2] + 1
    sizes = word_bounds[1::2] - word_bounds[::2]
    text_bounds = np.searchsorted(starts, offsets)
    sizes[text_bounds[1:] - 1] = 0
    return *_keys(data, starts, sizes), np.diff(text_bounds)


def _read_uint64(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Read a uint64 at each byte offset. Two aligned reads are faster than one unaligned read."""
    aligned = data.view("<u8")
    idx = starts >> 3
    shift = ((starts & 7) << 3).view(np.uint64)
    return aligned[idx] >> shift | aligned[1:][idx] << 64 - shift


def _keys(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    heads = _read_uint64(data, starts)
    tails = np.zeros(len(starts), np.uint64)
    tail_idx = np.flatnonzero(sizes > _HEAD_BYTES)
    tail_masks = _BYTE_MASKS.take(sizes[tail_idx] - _HEAD_BYTES, mode="clip")
    tails[tail_idx] = _read_uint64(data, starts[tail_idx] + _HEAD_BYTES) & tail_masks

    long_idx = tail_idx[sizes[tail_idx] > _SPELLED_BYTES]
    view = memoryview(data)
    spans = map(
        slice, starts[long_idx].tolist(), (starts[long_idx] + sizes[long_idx]).tolist()
    )
    digests = b"".join(map(xxhash.xxh3_128_digest, map(view.__getitem__, spans)))
    heads[long_idx], tails[long_idx] = np.frombuffer(digests, "<u8").reshape(-1, 2).T

    # Encode the size in the head's last byte, since a word may end in zero bytes.
    size_classes = np.arange(_SPELLED_BYTES + 2, dtype=np.uint64)
    heads &= _BYTE_MASKS[np.minimum(size_classes, _HEAD_BYTES)].take(sizes, mode="clip")
    heads |= ((size_classes + 1) << 8 * _HEAD_BYTES).take(sizes, mode="clip")
    heads[tail_idx] += _splitmix64(tails[tail_idx])
    return _splitmix64(heads).view(np.int64), tails.view(np.int64)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function in place. It is bijective, so it adds no collisions."""
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
