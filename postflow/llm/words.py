"""Vectorized tokenization of texts into 64-bit word hashes, without a Python object per word."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import xxhash

from postflow.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, mix64

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# Longer words are rare, and are hashed one by one.
_SHORT_WORD_BYTES = 32


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch in which text ``i`` spans words ``offsets[i]`` to ``offsets[i + 1] - 1``.

    Word ``j`` is ``data[starts[j]:ends[j]]`` and has the hash ``hashes[j]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def by_text(self) -> Iterator[np.ndarray]:
        """Iterate over the word hashes of each text."""
        return (
            self.hashes[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )


def split_words(texts: Sequence[bytes], fold_case: bool = False) -> TokenizedTexts:
    """Split UTF-8 texts on ASCII whitespace. With ``fold_case``, A to Z are lowercased first."""
    buffer = b" ".join([b"", *texts, b" " * 8])
    if fold_case:
        buffer = buffer.lower()
    data = np.frombuffer(buffer, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts = np.flatnonzero(in_word[1:] > in_word[:-1]) + 1
    ends = np.flatnonzero(in_word[1:] < in_word[:-1]) + 1
    offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return TokenizedTexts(
        data, starts, ends, hash_words(buffer, starts, ends - starts), offsets
    )


def hash_words(buffer: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each word's length and content, in 8-byte chunks.

    ``buffer`` must have 8 bytes of padding after the last word.
    """
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    first_chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_chunks + lengths.view(np.uint64) * GOLDEN_RATIO_64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + chunks)
        pending = pending[remaining > 8]
    for word_index, start, length in zip(pending, starts[pending], lengths[pending]):
        hashes[word_index] = xxhash.xxh3_64_intdigest(buffer[start : start + length])
    return hashes
