"""Pack documents into bounded-length sequences with sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). Packing shuffles only
the chunk lengths; token ids stay in the partition where the text was read.
"""

import json
import math
from collections.abc import Sequence
from functools import cached_property, partial
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from postflow.llm.arrays import lengths_to_offsets, concat_ranges
from postflow.llm.spans import ENCODING_SLICE_BYTES, SpanCache
from postflow.llm.storage import store
from postflow.llm.tasks import (
    Batches,
    map_batches,
    prepare_workers,
    text_bytes,
    text_slices,
)

# A packing group of this many chunks uses a few megabytes and wastes only a few sequences.
PIECES_PER_GROUP = 32_768
# Limits the broadcast size; public tokenizers are at most about 35 MB.
MAX_TOKENIZER_BYTES = 64 << 20

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_PIECE_KEY = ("doc_id", "piece", "start", "length", "ids_crc32")
# Byte-level vocabularies map bytes that are unprintable in Latin-1 to code points starting at 256.
_UNPRINTABLE_BYTES = {
    byte: 256 + index
    for index, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


class DocumentTokenizer:
    """Wrapper for a ``tokenizers`` tokenizer that encodes special tokens as ordinary text."""

    def __init__(self, tokenizer_json: str):
        if len(tokenizer_json) > MAX_TOKENIZER_BYTES:
            raise ValueError(f"a tokenizer may take up to {MAX_TOKENIZER_BYTES} bytes")
        self._definition = tokenizer_json

    def __reduce__(self):
        return DocumentTokenizer, (self._definition,)

    @classmethod
    def from_file(cls, path: str) -> "DocumentTokenizer":
        """Load a tokenizer from a JSON file. Executors do not need access to the file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids of each text, without truncating or adding special tokens."""
        if self._memo:
            return self._memo.encode(texts)
        encodings = (
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            )
            for text in texts
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> SpanCache | None:
        """Span cache for plain byte-level tokenizers; others may not encode spans independently."""
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_cacheable = (
            config["normalizer"] is None
            and all(token["special"] for token in config["added_tokens"])
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        return (
            SpanCache(partial(_encode_spans, self._tokenizer)) if is_cacheable else None
        )


def _encode_spans(tokenizer: Tokenizer, spans: list[str]) -> pa.ListArray:
    tokenize = tokenizer.model.tokenize
    token_ids = []
    offsets = [0]
    for span in spans:
        if span.removeprefix(" ").isalpha():
            # Alphabetic words can skip pre-tokenization, which dominates the tokenizer's runtime.
            byte_level_text = (
                span.encode().decode("latin-1").translate(_UNPRINTABLE_BYTES)
            )
            token_ids += [token.id for token in tokenize(byte_level_text)]
        else:
            token_ids += tokenizer.encode(span, add_special_tokens=False).ids
        offsets.append(len(token_ids))
    return pa.ListArray.from_arrays(offsets, pa.array(token_ids, pa.int32()))


def chunk_documents(
    documents: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int,
    eos_id: int,
    include_token_ids: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``ids_crc32``
    (checksum of the token ids as little-endian 32-bit integers), plus ``token_ids`` if
    ``include_token_ids`` is set. Only a document's first chunk may be shorter than ``capacity``.
    A null or empty text yields one chunk containing ``eos_id``. Each row is treated as a document,
    even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def chunk_partition(batches: Batches) -> Batches:
        for batch in batches:
            for rows, texts in text_slices(batch["text"], ENCODING_SLICE_BYTES):
                chunks = _chunk_batch(
                    batch["doc_id"][rows],
                    tokenizer_bc.value.encode(texts),
                    capacity,
                    eos_id,
                )
                yield chunks if include_token_ids else chunks.drop_columns("token_ids")

    texts_df = documents.select(col("doc_id").cast("bigint"), text_bytes())
    return map_batches(
        texts_df,
        chunk_partition,
        _PIECE_SCHEMA + (", token_ids array<int>" if include_token_ids else ""),
    )


def pack_pieces(
    chunks: DataFrame, capacity: int, chunks_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Assign each chunk from :func:`chunk_documents` a ``sequence_id`` and an ``offset`` within it.

    Chunks are hash-partitioned into groups of about ``chunks_per_group``, regardless of source or
    length, and each group is packed independently, longest chunk first. Ties are broken by
    ``doc_id`` and ``piece``, so the result does not depend on the input partitioning. Duplicate
    chunks are packed once per occurrence, and empty input returns no rows.
    """
    stored = store(chunks.select(*_PIECE_KEY), "pieces")
    n_groups = max(1, math.ceil(stored.count / chunks_per_group))

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        tie_breakers = [(name, "ascending") for name in _PIECE_KEY]
        group = group.drop_columns("lane").sort_by(
            [("length", "descending"), *tie_breakers]
        )
        bins, offsets = pack_lengths(group["length"].to_numpy(), capacity)
        packed = group.append_column(
            "sequence_id", pa.array(bins * n_groups + key[0].as_py())
        )
        return packed.append_column("offset", pa.array(offsets))

    prepare_workers(chunks.sparkSession)
    return (
        stored.rows.withColumn("lane", pmod(xxhash64(*_PIECE_KEY), lit(n_groups)))
        .groupBy("lane")
        .applyInArrow(pack_group, f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint")
    )


def pack_documents(
    documents: DataFrame, tokenizer: DocumentTokenizer, capacity: int, eos_id: int
) -> DataFrame:
    """Return each chunk's placement, using :func:`chunk_documents` and :func:`pack_pieces`."""
    return pack_pieces(
        chunk_documents(documents, tokenizer, capacity, eos_id), capacity
    )


def packed_sequences(
    documents: DataFrame, tokenizer: DocumentTokenizer, capacity: int, eos_id: int
) -> DataFrame:
    """Build the unpadded token sequences described by :func:`pack_documents`.

    Returns ``sequence_id`` and ``token_ids``, plus each chunk's offset in ``offsets`` and its
    document id in ``doc_ids`` for building the attention mask.
    """
    chunks = store(
        chunk_documents(documents, tokenizer, capacity, eos_id, True), "token-ids"
    ).rows
    join_key = struct(*_PIECE_KEY).alias("key")
    placements = pack_pieces(chunks, capacity).select(
        join_key, "sequence_id", "offset", "doc_id"
    )
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        placements.join(
            chunks.select(join_key, "token_ids").dropDuplicates(["key"]), "key"
        )
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            flatten("parts.token_ids").alias("token_ids"),
            col("parts.offset").alias("offsets"),
            col("parts.doc_id").alias("doc_ids"),
        )
    )


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack the lengths with :func:`pack_sum_of_squares`, then repack underfilled bins.

    The online algorithm leaves bins open for future items. To compact them, bins with at least 1,
    2, 4, ... free slots are repacked with the same algorithm, provided that needs no extra bins.
    """
    bins, offsets = pack_sum_of_squares(lengths.tolist(), capacity)
    for exponent in range(capacity.bit_length()):
        repack_mask = capacity - np.bincount(bins, lengths)[bins] >= 1 << exponent
        new_bins, new_offsets = pack_sum_of_squares(
            lengths[repack_mask].tolist(), capacity
        )
        if len(np.unique(new_bins)) <= len(np.unique(bins[repack_mask])):
            bins[repack_mask], offsets[repack_mask] = (
                new_bins + bins.max(initial=0) + 1,
                new_offsets,
            )
    return np.unique(bins, return_inverse=True)[1], offsets


def pack_sum_of_squares(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in input order and return each item's bin and offset within that bin.

    Let ``n[g]`` be the number of open bins with ``g`` free slots. Each item goes to the open or new
    bin that minimizes the sum of squares of ``n``. Ties are broken by best fit.
    """
    n_open = np.zeros(capacity + 1, np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    n_bins = 0
    for index, length in enumerate(lengths):
        if not 0 < length <= capacity:
            raise ValueError(f"a piece of {length} tokens does not fit {capacity}")
        # Costs are indexed by the free slots left after placement; full and new bins don't count.
        add_cost = 2 * n_open[: capacity - length + 1] + 1
        remove_cost = np.where(n_open[length:] > 0, 1 - 2 * n_open[length:], np.inf)
        add_cost[0] = remove_cost[-1] = 0
        remaining = int((add_cost + remove_cost).argmin())
        gap = remaining + length
        if gap == capacity:
            bin_id, n_bins = n_bins, n_bins + 1
        else:
            bin_id = open_bins[gap].pop()
            n_open[gap] -= 1
        if remaining:
            open_bins[remaining].append(bin_id)
            n_open[remaining] += 1
        bins[index], offsets[index] = bin_id, capacity - gap
    return bins, offsets


def _chunk_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    text_offsets = encoded.offsets.to_numpy()
    token_ids = np.insert(encoded.values.to_numpy(), text_offsets[1:], eos_id).astype(
        "<i4", copy=False
    )
    n_tokens = np.diff(text_offsets).astype(np.int64) + 1
    n_chunks = -(-n_tokens // capacity)
    doc_index = np.repeat(np.arange(len(n_tokens)), n_chunks)
    chunk_index = concat_ranges(0, n_chunks)
    end = n_tokens[doc_index] - (n_chunks[doc_index] - 1 - chunk_index) * capacity
    start = np.maximum(end - capacity, 0)
    chunk_offsets = lengths_to_offsets(end - start)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids_crc32": np.array(
                [crc32(chunk) for chunk in np.split(token_ids, chunk_offsets[1:-1])],
                np.int64,
            ),
            "token_ids": pa.ListArray.from_arrays(chunk_offsets, token_ids),
        }
    )
