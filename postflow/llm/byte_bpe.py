"""Byte-level BPE encoding and decoding of a corpus, as narrow transformations with no shuffle."""

import base64
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from postflow.llm.arrays import lengths_to_offsets, concat_ranges
from postflow.llm.spans import ENCODING_SLICE_BYTES, SpanCache
from postflow.llm.tasks import make_arrow_udf, map_texts, with_struct_fields
from postflow.llm.transducer import MergeTransducer, Utf8StreamDecoder

# The pre-tokenization pattern used to build the public rank files. Merges never cross its matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits the broadcast size; public vocabularies have up to about 250,000 tokens.
MAX_VOCABULARY = 1_000_000

_IDS_PER_PART = 1024
_ROWS_PER_SLICE = 512
_REPLACEMENT = "\ufffd".encode()


class ByteBpe:
    """A byte-level BPE tokenizer in which each token's rank is its id.

    Each worker builds the transducer lazily and reuses it across tasks.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(byte.to_bytes() not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each single byte"
            )
        if max(len(ranks), *ranks.values()) > MAX_VOCABULARY:
            raise ValueError(f"a vocabulary may have ids up to {MAX_VOCABULARY}")
        self._ranks = dict(ranks)

    def __reduce__(self):
        return ByteBpe, (self._ranks,)

    @classmethod
    def from_rank_file(cls, path: str) -> "ByteBpe":
        """Load a file with a Base64 token and its rank per line. Executors do not need the file."""
        with open(path, "rb") as file:
            entries = [line.split() for line in file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode each text as token ids, with no special-token handling."""
        return self._memo.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, feeding the streaming UTF-8 decoder in chunks."""
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        starts = lengths_to_offsets(lengths)
        n_chunks = -(-lengths // _IDS_PER_PART)
        offsets = np.repeat(starts[:-1], n_chunks) + _IDS_PER_PART * concat_ranges(
            0, n_chunks
        )
        tokens = pa.ListArray.from_arrays(
            np.append(offsets, starts[-1]), self._spell(ids.flatten())
        )
        chunks = pc.binary_join(tokens, b"").to_pylist()
        texts = [
            "".join(_decode_utf8_chunks(chunks[a:b]))
            for a, b in pairwise(lengths_to_offsets(n_chunks).tolist())
        ]
        return pa.array(texts, pa.string())

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Decode ids incrementally, yielding the characters each chunk completes, then flush."""
        token_chunks = (self._spell(pa.array(chunk, pa.int32())) for chunk in chunks)
        return _decode_utf8_chunks(
            b"".join(tokens.to_pylist()) for tokens in token_chunks
        )

    def _spell(self, ids: pa.Array) -> pa.Array:
        unk_id = len(self._tokens) - 1
        indices = ids.fill_null(unk_id).to_numpy()
        return self._tokens.take(
            np.where((indices < 0) | (indices > unk_id), unk_id, indices)
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [tokens.get(rank, _REPLACEMENT) for rank in range(max(tokens) + 2)]
        )

    @cached_property
    def _memo(self) -> SpanCache:
        ranks = self._ranks
        pretokenize = regex.compile(SPLIT_PATTERN).findall
        encode_piece = MergeTransducer(ranks).encode

        def encode_spans(spans: list[str]) -> pa.ListArray:
            ids, offsets = [], [0]
            for span in spans:
                for piece in map(str.encode, pretokenize(span)):
                    # With rank files, an exact token match is used even if no merges produce it.
                    ids += [ranks[piece]] if piece in ranks else encode_piece(piece)
                offsets.append(len(ids))
            return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))

        return SpanCache(encode_spans)


def encode_documents(documents: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Encode each full ``text`` into ``token_ids``, replacing any existing column of that name.

    Null or empty text produces no ids. All rows, including duplicates, and all other columns are
    preserved.
    """
    spark = documents.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)

    def encode(texts: list[bytes]) -> pa.Array:
        return tokenizer_bc.value.encode(texts)

    ids = map_texts(spark, encode, "array<int>", ENCODING_SLICE_BYTES)
    return documents.withColumn("token_ids", ids)


def decode_documents(
    encoded: DataFrame, tokenizer: ByteBpe, output_col: str = "text"
) -> DataFrame:
    """Decode ``token_ids`` into ``output_col``, replacing any existing column of that name.

    A null or empty list decodes to an empty string. Null or unknown ids decode to U+FFFD, as does
    invalid UTF-8, such as a list truncated mid-character. All rows are preserved.
    """
    tokenizer_bc = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for start in range(0, len(ids), _ROWS_PER_SLICE):
                yield tokenizer_bc.value.decode(ids[start : start + _ROWS_PER_SLICE])

    text = make_arrow_udf(encoded.sparkSession, decode, "string")("token_ids")
    return encoded.withColumn(output_col, text)


def encode_and_decode(documents: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add ``token_ids`` and the round-tripped ``decoded`` text, to audit a vocabulary.

    Equivalent to :func:`encode_documents` followed by :func:`decode_documents`, but uses one Python
    process per task instead of two.
    """
    spark = documents.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)

    def round_trip(texts: list[bytes]) -> pa.Array:
        ids = tokenizer_bc.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer_bc.value.decode(ids)], ["token_ids", "decoded"]
        )

    result_type = "token_ids array<int>, decoded string"
    return with_struct_fields(
        documents, map_texts(spark, round_trip, result_type, ENCODING_SLICE_BYTES)
    )


def _decode_utf8_chunks(chunks: Iterable[bytes]) -> Iterator[str]:
    decoder = Utf8StreamDecoder()
    yield from map(decoder.feed, chunks)
    yield decoder.finish()
