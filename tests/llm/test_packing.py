import math
import struct
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postflow.llm import packing, plans
from postflow.llm.packing import DocumentTokenizer, pack_lengths, pack_sum_of_squares
from postflow.llm.spans import SpanCache, tokenizer_file
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_STRATEGY,
    create_documents_df,
    read_table_rows,
)


def load_tokenizer_pair(filename="byte_bpe_50k.json"):
    hf_tokenizer = Tokenizer.from_file(tokenizer_file(filename))
    hf_tokenizer.encode_special_tokens = True
    tokenizer = DocumentTokenizer.from_file(tokenizer_file(filename))
    return (
        tokenizer,
        lambda text: hf_tokenizer.encode(text or "", add_special_tokens=False).ids,
    )


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizers(request):
    return load_tokenizer_pair(request.param)


def checksum(token_ids):
    return crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


def reference_chunks(rows, encode, capacity):
    for doc_id, text in rows:
        token_ids = [*encode(text), 2]
        for chunk_index, end in enumerate(
            range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, checksum(
                token_ids[start:end]
            )


def count_gapless_sequences(assignments, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(assignments):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, max_size=5))
def test_token_ids_match_huggingface_tokenizer(tokenizers, texts):
    tokenizer, hf_encode = tokenizers
    assert tokenizer.encode([text.encode() for text in texts]).to_pylist() == list(
        map(hf_encode, texts)
    )


def test_span_cache_encodes_each_span_once_and_handles_overflow():
    def encode_as_bytes(spans):
        cache_misses.extend(spans)
        return pa.array([list(span.encode()) for span in spans], pa.list_(pa.int32()))

    texts = [f"a b{i} c c\n d{i % 3}".encode() for i in range(40)]
    for max_bytes in (200, 1 << 20):
        cache, cache_misses = SpanCache(encode_as_bytes, max_bytes), []
        assert [bytes(cache.encode([text])[0].as_py()) for text in texts] == texts
    assert len(cache_misses) == len(set(cache_misses))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_bin_assignment_minimizes_sum_of_squares(lengths):
    def sum_of_squares(loads):
        return sum(n**2 for load, n in Counter(loads.values()).items() if load < 12)

    bin_loads = Counter()
    for length, bin_id, offset in zip(lengths, *pack_sum_of_squares(lengths, 12)):
        candidates = {
            i: bin_loads + Counter({i: length}) for i in range(len(bin_loads) + 1)
        }
        feasible_costs = {
            i: (sum_of_squares(loads), -loads[i])
            for i, loads in candidates.items()
            if loads[i] <= 12
        }
        assert (
            feasible_costs[bin_id] == min(feasible_costs.values())
            and offset == bin_loads[bin_id]
        )
        bin_loads = candidates[bin_id]
    assignments = zip(*pack_lengths(np.array(lengths, np.int64), 12), lengths)
    assert count_gapless_sequences(assignments, 12) <= len(bin_loads)


def test_packing_edge_cases_is_lossless_and_independent_of_partitioning(spark):
    tokenizer, hf_encode = load_tokenizer_pair()
    texts = [*EDGE_CASE_TEXTS, " a" * 15, " a" * 16, " a" * 31, "long text " * 30_000]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (None, "no id"),
        (3, "one"),
        (3, "other"),
    ]
    documents_df = create_documents_df(spark, rows, "piece", "length", "lane", "offset")
    result, repartitioned_result = (
        collect_rows(
            packing.pack_pieces(packing.chunk_documents(df, tokenizer, 16, 2), 16, 500)
        )
        for df in (documents_df, documents_df.repartition(5))
    )
    assert result == repartitioned_result
    assert_same_rows([row[:5] for row in result], reference_chunks(rows, hf_encode, 16))
    count_gapless_sequences([(*row[5:], row[3]) for row in result], 16)
    assert (
        packing.pack_documents(
            create_documents_df(spark, []), tokenizer, 16, 2
        ).collect()
        == []
    )


def test_packed_sequences_contain_chunk_token_ids(spark):
    tokenizer, hf_encode = load_tokenizer_pair()
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    actual = [
        (doc_id, checksum(token_ids[start:end]))
        for _, token_ids, offsets, doc_ids in collect_rows(
            packing.packed_sequences(create_documents_df(spark, rows), tokenizer, 32, 2)
        )
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], len(token_ids)])
    ]
    assert_same_rows(
        actual,
        [(chunk[0], chunk[4]) for chunk in reference_chunks(rows, hf_encode, 32)],
    )


def test_plan_sequence_count_is_within_one_percent_of_lower_bound(spark, sample_dir):
    documents = read_table_rows(sample_dir, "documents", "doc_id", "text")
    rows = collect_rows(plans.packed_documents(spark, sample_dir))
    assert_same_rows(
        [row[:5] for row in rows],
        reference_chunks(documents, load_tokenizer_pair()[1], 1024),
    )
    n_sequences = count_gapless_sequences([(*row[5:], row[3]) for row in rows], 1024)
    assert n_sequences <= 1.01 * math.ceil(sum(row[3] for row in rows) / 1024)
