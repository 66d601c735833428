"""Cache token ids so that each distinct word is encoded once rather than at every occurrence."""

import os
from collections.abc import Callable, Sequence
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postflow.llm.arrays import lengths_to_offsets
from postflow.llm.words import hash_words

# Inserting spans copies the cache; slices of this size amortize that cost.
ENCODING_SLICE_BYTES = 4 << 20
MAX_CACHE_BYTES = 32 << 20

_ASCII_WHITE_SPACE = list(b"\t\n\v\f\r ")
# UTF-8 lead bytes of all non-ASCII whitespace.
_WHITE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

# A byte pair's boundary type is the bitwise AND of its first and second bytes' flags.
_SPACE_THEN_WORD, _LETTER_THEN_PUNCTUATION = 1, 2
_FIRST_BYTE_FLAGS = bytes(
    _SPACE_THEN_WORD * (byte in _ASCII_WHITE_SPACE)
    + _LETTER_THEN_PUNCTUATION * (chr(byte) in ascii_letters)
    for byte in range(256)
)
_SECOND_BYTE_FLAGS = bytes(
    _SPACE_THEN_WORD * (byte not in _ASCII_WHITE_SPACE + _WHITE_SPACE_LEAD_BYTES)
    + _LETTER_THEN_PUNCTUATION * (chr(byte) in punctuation)
    for byte in range(256)
)


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, filename)


class SpanCache:
    """A cache of token ids per span that is cleared once it exceeds ``max_bytes``.

    A span starts at the last whitespace before a word, or at punctuation after a letter. The
    byte-level BPE pre-tokenizer regex always starts a match there, and splits the preceding text
    the same way whether or not more follows. A text's token ids are therefore the concatenation of
    its spans' token ids.
    """

    def __init__(
        self,
        encode_spans: Callable[[list[str]], pa.ListArray],
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._encode_spans = encode_spans
        self._max_bytes = max_bytes
        self._forget()

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids of each text. Invalid UTF-8 is replaced with U+FFFD."""
        spans, offsets = _split_into_spans(texts)
        dict_encoded = spans.dictionary_encode()
        token_ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(offsets), token_ids.values
        )

    def _look_up(self, spans: pa.Array) -> pa.ListArray:
        if self._spans.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        hashes = _hash_spans(spans)
        order = np.argsort(hashes)
        positions = self._hashes.searchsorted(hashes[order])
        slots = np.empty(len(spans), np.int32)
        slots[order] = self._slots.take(positions, mode="clip")
        is_miss = pc.not_equal(self._spans.take(slots), spans).to_numpy(False)[order]
        if is_miss.any():
            miss_indices = order[is_miss]
            slots[miss_indices] = len(self._spans) + np.arange(len(miss_indices))
            new_spans = spans.take(miss_indices)
            new_ids = self._encode_spans(
                [span.decode(errors="replace") for span in new_spans.to_pylist()]
            )
            self._spans = pa.concat_arrays([self._spans, new_spans])
            self._ids = pa.concat_arrays([self._ids, new_ids])
            self._hashes = np.insert(
                self._hashes, positions[is_miss], hashes[miss_indices]
            )
            self._slots = np.insert(
                self._slots, positions[is_miss], slots[miss_indices]
            )
        return self._ids.take(slots)

    def _forget(self) -> None:
        """Reset the cache to the empty span. ``_slots`` maps sorted ``_hashes`` to span indices."""
        self._spans = pa.array([b""], pa.large_binary())
        self._ids = pa.array([[]], pa.list_(pa.int32()))
        self._hashes, self._slots = np.zeros(1, np.uint64), np.zeros(1, np.int32)


def _hash_spans(spans: pa.Array) -> np.ndarray:
    lengths = pc.binary_length(spans).to_numpy()
    return hash_words(
        bytes(spans.buffers()[2]) + bytes(8), lengths_to_offsets(lengths)[:-1], lengths
    )


def _split_into_spans(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return all spans and the index of each text's first span."""
    joined = b"".join(texts)
    first_flags, second_flags = (
        np.frombuffer(joined.translate(t), "u1")
        for t in (_FIRST_BYTE_FLAGS, _SECOND_BYTE_FLAGS)
    )
    boundary_types = first_flags[:-1] & second_flags[1:]
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[:-2] = boundary_types == _SPACE_THEN_WORD
    is_boundary[1:-1] |= boundary_types == _LETTER_THEN_PUNCTUATION
    is_boundary[text_offsets] = True
    span_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(span_offsets), pa.py_buffer(joined)]
    spans = pa.Array.from_buffers(pa.large_binary(), len(span_offsets) - 1, buffers)
    return spans, np.searchsorted(span_offsets, text_offsets)
