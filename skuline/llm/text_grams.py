"""Hashed n-grams of bytes and of word repetitions, computed for whole batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from skuline.llm.word_arrays import find_words, text_blocks

_SPREAD = np.uint32(0x9E3779B1)


def byte_grams(column: pa.Array, sizes: tuple[int, ...], bits: int, repeats: bool = False) -> Iterator[np.ndarray]:
    """For each whole text the buckets (below ``2**bits``) of all its n-grams, with repetition.

    N-grams are runs of UTF-8 bytes of each of ``sizes``. With ``repeats``, runs of 2 to 4 equal
    words in a row add a gram each that is the same for any word. An empty text has none."""
    shift = np.uint32(32 - bits)
    for block in text_blocks(column):
        data = block.data.astype(np.uint32)
        hashed = []
        for size in sizes:
            gram = np.zeros(max(0, len(data) - size + 1), np.uint32)
            for i in range(size):
                gram = gram * np.uint32(257) + data[i : len(data) - size + 1 + i] + np.uint32(1)
            gram = (gram + np.uint32(size << 28)) * _SPREAD
            hashed.append(((gram ^ (gram >> np.uint32(15))) * _SPREAD >> shift).astype(np.int32))
        words = find_words(block) if repeats else None
        for i in range(len(block)):
            a, b = block.offsets[i], block.offsets[i + 1]
            grams = [h[a : max(a, b - size + 1)] for h, size in zip(hashed, sizes)]
            if words is not None:
                own = words.hashes[words.first[i] : words.first[i + 1]]
                run = own[1:] == own[:-1]
                for length in (2, 3, 4):
                    if run.any():
                        grams.append(np.array([length], np.int32))
                    run = run[1:] & run[:-1]
            yield np.concatenate(grams)
