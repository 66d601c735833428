import base64
import codecs
import hashlib
import random
import unicodedata
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from postflow.llm import plans
from postflow.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_documents,
    encode_documents,
)
from postflow.llm.spans import tokenizer_file
from postflow.llm.transducer import MergeTransducer, Utf8StreamDecoder
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_STRATEGY,
    create_documents_df,
    read_table_rows,
)


def load_ranks(filename):
    entries = (
        line.split()
        for line in Path(tokenizer_file(filename)).read_bytes().splitlines()
    )
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def build_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def both_encoders(request):
    tokenizer = ByteBpe.from_rank_file(tokenizer_file(request.param))
    return tokenizer, build_reference_encoder(load_ranks(request.param)).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return load_ranks("byte_bpe_50k.tiktoken")


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, max_size=5))
def test_encoding_matches_tiktoken_and_round_trips(both_encoders, texts):
    tokenizer, reference_encode = both_encoders
    ids = tokenizer.encode([text.encode() for text in texts])
    assert ids.to_pylist() == [reference_encode(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == texts


def test_pretokenization_matches_tiktoken_across_unicode_scripts(ranks):
    assigned_chars = (
        c for c in map(chr, range(0x3400)) if unicodedata.category(c) != "Cn"
    )
    text = "".join(f"a{c} {c}  1{c}'s" for c in assigned_chars)
    assert ByteBpe(ranks).encode([text.encode()])[0].as_py() == build_reference_encoder(
        ranks
    ).encode(text)


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=6),
)
def test_transducer_matches_tiktoken_for_any_merge_order_and_transition_limit(
    tokens, text
):
    vocabulary = [byte.to_bytes() for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    for max_transitions in (3, 1000):
        ids = MergeTransducer(ranks, max_transitions).encode(text.encode())
        assert ids == build_reference_encoder(ranks, ".+").encode(text)


def test_lookahead_is_bounded_for_long_pieces(ranks):
    transducer = MergeTransducer(ranks)
    letters = "".join(random.Random(0).choices("theor", k=20_000))
    for piece in (letters, "a" * 20_001, "-" * 3001):
        assert transducer.encode(piece.encode()) == build_reference_encoder(
            ranks
        ).encode(piece)
    assert transducer.longest_lookahead() <= 256


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4")).map(
            bytes
        )
    )
)
def test_streaming_decode_matches_one_shot_decode(chunks):
    decoder = Utf8StreamDecoder()
    text = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert text == codecs.decode(b"".join(chunks), errors="replace")


def test_multibyte_character_is_buffered_until_its_last_token(ranks):
    chunks = [[ranks[byte.to_bytes()]] for byte in "a🙂é".encode()[:-1]]
    assert list(ByteBpe(ranks).decode_stream(chunks)) == [
        "a",
        "",
        "",
        "",
        "🙂",
        "",
        "�",
    ]


def test_edge_case_rows_and_long_texts_round_trip(spark, ranks):
    texts = [*EDGE_CASE_TEXTS, "one", "漢🙂é " * 100_000, " " * 50_000]
    documents_df = create_documents_df(
        spark, ((None, text) for text in texts), "token_ids", "with.dot"
    )
    tokenizer = ByteBpe(ranks)
    reference_encode = build_reference_encoder(ranks).encode_ordinary
    result_df = decode_documents(
        encode_documents(documents_df, tokenizer), tokenizer, "decoded"
    )
    expected = [
        (None, text, reference_encode(text or ""), "extra", text or "")
        for text in texts
    ]
    assert_same_rows(collect_rows(result_df), expected)
    assert "Exchange" not in get_physical_plan(result_df)
    assert encode_documents(create_documents_df(spark, []), tokenizer).collect() == []


def test_decode_handles_null_and_unknown_token_ids(spark, ranks):
    rows = [(None,), ([],), ([ranks[b"a"], None, -1, 10**9, ranks[b"\xc3"]],)]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "token_ids array<int>"), ByteBpe(ranks)
    )
    assert collect_rows(decoded_df.select("text")) == [("",), ("",), ("a" + "�" * 4,)]


def test_plan_digests_match_tiktoken_ids_and_source_text(spark, sample_dir, ranks):
    def build_expected_row(doc_id, text):
        ids = encoder.encode_ordinary(text)
        hash_inputs = (" ".join(map(str, ids)), text)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    encoder = build_reference_encoder(ranks)
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_rows(plans.token_round_trip(spark, sample_dir)) == [
        build_expected_row(*row) for row in rows
    ]
