"""Tests that BPE encoding matches tiktoken on unsplit texts and round-trips losslessly."""

import base64
import struct

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.bpe import (
    SPLIT_PATTERN,
    decode_documents,
    encode_documents,
    split_sections,
)
from tallymill.llm.queries import bpe_round_trip, default_rank_file
from tallymill.sources.tables import literal_table
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_rows,
    sample_rows,
    sha256,
)


@pytest.fixture(scope="module")
def encode():
    with open(default_rank_file(), "rb") as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    encoding = tiktoken.Encoding(
        "w", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode_and_pack(text):
        token_ids = encoding.encode_ordinary(text or "")
        return len(token_ids), struct.pack(f"<{len(token_ids)}I", *token_ids)

    return encode_and_pack


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("asl'1 \n\t\x1c\x85\xa0.,é日、", max_size=30), st.integers(1, 5))
def test_split_sections_preserves_pretokenisation(text, section_size):
    sections = split_sections(text, section_size)
    pretokens = [
        pretoken
        for section in sections
        for pretoken in regex.findall(SPLIT_PATTERN, section)
    ]
    assert pretokens == regex.findall(SPLIT_PATTERN, text)


def test_encodes_and_decodes_edge_cases_and_long_texts(spark, encode):
    rows = [
        (1, "<|endoftext|> isn't special"),
        (2, "日本語の文章、" * 12_000),
        (3, "ab1" * 30_000 + "  \n x"),
        *edge_case_rows(),
    ]
    encoded_df = encode_documents(documents(spark, rows), default_rank_file())
    assert to_multiset(encoded_df) == to_multiset(
        [(doc_id, *encode(text)) for doc_id, text in rows]
    )
    decoded_df = decode_documents(encoded_df, default_rank_file())
    assert to_multiset(decoded_df) == to_multiset(
        [(doc_id, (text or "").encode()) for doc_id, text in rows]
    )
    assert encode_documents(documents(spark, []), default_rank_file()).collect() == []


def test_round_trips_pretokens_over_one_megabyte(spark):
    rows = [(1, " " * 1_100_000 + "x"), (2, "a" * 1_100_000)]
    encoded_df = encode_documents(
        documents(spark, rows), default_rank_file(), decode=True
    )
    expected = [(doc_id, sha256(text)) for doc_id, text in rows]
    assert to_multiset(
        encoded_df.selectExpr("doc_id", "sha2(decoded, 256)")
    ) == to_multiset(expected)


def test_partial_token_sequences_decode_to_raw_bytes(spark, encode):
    _, packed_ids = encode("𝔘")
    rows = [(1, packed_ids[:4]), (2, packed_ids[4:]), (3, None)]
    encoded_df = literal_table(spark, rows, "doc_id bigint, token_ids binary")
    decoded = dict(decode_documents(encoded_df, default_rank_file()).collect())
    assert (
        decoded[1]
        and decoded[2]
        and decoded[1] + decoded[2] == "𝔘".encode()
        and decoded[3] == b""
    )


def test_query_matches_reference_on_sample_tables(spark, sample_dir, encode):
    expected = [
        (doc_id, n_tokens, sha256(packed_ids), sha256(text or ""))
        for doc_id, text in sample_rows(sample_dir, "documents", "doc_id", "text")
        for n_tokens, packed_ids in [encode(text)]
    ]
    assert to_multiset(bpe_round_trip(spark, sample_dir)) == to_multiset(expected)
