"""Byte-level BPE tokenization using tiktoken and a local rank file.

Token ids are stored as a binary column of little-endian unsigned 32-bit integers, the layout that
training data loaders memory-map: ``numpy.frombuffer(row.token_ids, "<u4")``.
"""

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tallymill.llm.storage import broadcast_object
from tallymill.llm.texts import Texts, map_text_batches, report

# Pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_DTYPE = np.dtype("<u4")
SECTION_CHARS = 2**15

# Matches the end of a word before whitespace, or a letter or digit before punctuation. No pre-token
# crosses such a boundary, and no pre-token before it depends on the text after it.
_SAFE_BOUNDARY = re.compile(r"\S(?=[ \t\r\n])|[0-9A-Za-zぁ-ん一-龥](?=[!,./:;?、。，])")

_MAX_RANK_FILE_BYTES = 2**25
_ENCODED_SCHEMA = "n_tokens bigint, token_ids binary"


def split_sections(text: str, size: int) -> Iterator[str]:
    """Split text at the first safe boundary after every ``size`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + size - 1):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


class _Tokenizer:
    """BPE tokenizer loaded from a rank file. Encoders are built lazily, once per Python worker."""

    def __init__(self, rank_file: str | os.PathLike):
        path = Path(rank_file)
        if path.stat().st_size > _MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is too large for a rank file")
        lines = map(bytes.split, filter(None, path.read_bytes().splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _encode_section(self, section: str) -> bytes:
        if len(section) <= 2 * SECTION_CHARS:
            encoding, parts = self._splitting, [section]
        else:
            # Tiktoken's regex engine overflows its stack on very long pre-tokens.
            encoding, parts = self._unsplit, regex.findall(SPLIT_PATTERN, section)
        arrays = (
            encoding.encode_to_numpy(part, disallowed_special=()) for part in parts
        )
        return b"".join(ids.astype(TOKEN_DTYPE, copy=False).tobytes() for ids in arrays)

    def encode(self, text: str) -> bytes:
        return b"".join(
            map(self._encode_section, filter(None, split_sections(text, SECTION_CHARS)))
        )

    def decode(self, token_ids: bytes) -> bytes:
        ids = np.frombuffer(token_ids, TOKEN_DTYPE)
        parts = (
            ids[start : start + SECTION_CHARS]
            for start in range(0, len(ids), SECTION_CHARS)
        )
        return b"".join(self._splitting.decode_bytes(part.tolist()) for part in parts)


def _broadcast_tokenizer(df: DataFrame, rank_file: str | os.PathLike) -> Broadcast:
    return broadcast_object(df.sparkSession, _Tokenizer(rank_file))


def _encode(tokenizer: Broadcast, decode: bool, texts: Texts) -> dict:
    encoded = [tokenizer.value.encode(text.decode(errors="replace")) for text in texts]
    return {
        "n_tokens": [len(ids) // TOKEN_DTYPE.itemsize for ids in encoded],
        "token_ids": encoded,
        "decoded": list(map(tokenizer.value.decode, encoded)) if decode else None,
    }


def _decode(tokenizer: Broadcast, token_ids: Texts) -> dict:
    return {"decoded": list(map(tokenizer.value.decode, token_ids))}


def encode_documents(
    documents: DataFrame, rank_file: str | os.PathLike, decode: bool = False
) -> DataFrame:
    """Return each document's ``n_tokens`` and ``token_ids``, treating special tokens as plain text.

    Returns one row per input row, including duplicates and rows with a null id. Null or empty text
    has no tokens. Long text is encoded in sections, which does not affect the token ids.

    Args:
        rank_file: a ``.tiktoken`` file, needed only on the machine that submits the job.
        decode: also decode the ids in the same pass, into the binary column ``decoded``.
    """
    encode = partial(_encode, _broadcast_tokenizer(documents, rank_file), decode)
    schema = f"{_ENCODED_SCHEMA}, decoded binary" if decode else _ENCODED_SCHEMA
    return report(documents, map_text_batches(encode, schema))


def decode_documents(encoded: DataFrame, rank_file: str | os.PathLike) -> DataFrame:
    """Decode ``token_ids`` into the binary column ``decoded``. Null decodes to empty bytes.

    The output is binary because a truncated sequence may end mid-character. The job fails if an id
    is missing from the rank file.
    """
    decode = partial(_decode, _broadcast_tokenizer(encoded, rank_file))
    token_ids = coalesce("token_ids", lit(b""))
    return report(
        encoded, map_text_batches(decode, "decoded binary", content=token_ids)
    )
