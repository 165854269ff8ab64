"""Detect credentials in documents using known patterns and randomness tests.

Every long token is a candidate key unless the tests in the ``randomness`` module reject it as
non-random. With billions of tokens, a fixed significance level would dismiss many real keys by
chance. A first pass therefore builds a corpus-wide histogram of p-values, and the
Benjamini-Hochberg procedure sets a cutoff for each encoding and length band. This bounds the
fraction of real keys among the dismissed tokens. A second pass reports the remaining candidates.
Token hashes are shuffled, never the tokens themselves.

A token that fits no single encoding, such as a path with both ``/`` and ``-``, is tested on its
maximal substrings that do.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, inline

from tallymill.llm.randomness import (
    ENCODINGS,
    benjamini_hochberg,
    infer_encoding,
    randomness_p_value,
)
from tallymill.llm.texts import Texts, map_text_batches, report

# Known credential formats: (regex, capture group of the value, minimum value length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM = "random"

# False discovery rate by minimum token length. The tests have little power on short tokens, so
# those are dismissed on weaker evidence to avoid reporting ordinary identifiers.
DISCOVERY_RATES = {20: 0.10, 32: 0.05, 64: 0.01}

_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{20,}"
_ENCODED_RUN_PATTERNS = [
    re.compile(f"[A-Za-z0-9{symbols}]{{20,}}") for symbols in ("", "+/", "_-")
]
_MIN_KEY_BITS = 80

# P-values are rounded up to a logarithmic grid to bound the histogram collected to the driver.
_GRID_STEPS_PER_HALVING = 8
_GRID_HALVINGS = 64

_CANDIDATES_SCHEMA = "suspects array<struct<encoding: string, band: int, p_value: double, fingerprint: binary>>"
_SECRETS_SCHEMA = "secrets array<struct<kind: string, start: int, end: int>>"

Cutoffs = Mapping[tuple[str, int], float]


class _Candidate(NamedTuple):
    owner: int
    match: re.Match
    family: tuple[str, int]
    p_value: float


def _matches(pattern: str, texts: Texts) -> Iterator[tuple[int, re.Match]]:
    """Yield (text index, match) for each regex match. Only matching texts are decoded."""
    compiled = re.compile(pattern, re.ASCII)
    has_match = pc.match_substring_regex(texts.to_arrow(), pattern).to_pylist()
    for text_index, text in enumerate(texts):
        if has_match[text_index]:
            for match in compiled.finditer(text.decode(errors="replace")):
                yield text_index, match


def _iter_tokens(texts: Texts) -> Iterator[tuple[int, re.Match, str]]:
    """Yield (text index, match, encoding) for each long token, ordered by start offset."""
    for text_index, token_match in _matches(_TOKEN_PATTERN, texts):
        if encoding := infer_encoding(token_match[0]):
            yield text_index, token_match, encoding
            continue
        submatches = {
            match.span(): match
            for pattern in _ENCODED_RUN_PATTERNS
            for match in pattern.finditer(token_match.string, *token_match.span())
        }
        for _, match in sorted(submatches.items()):
            yield text_index, match, infer_encoding(match[0])


def _iter_candidates(rates: Mapping[int, float], texts: Texts) -> Iterator[_Candidate]:
    for text_index, match, encoding in _iter_tokens(texts):
        token = match[0]
        band = max((length for length in rates if length <= len(token)), default=None)
        if band is None:
            continue
        if len(token) * math.log2(sum(map(len, ENCODINGS[encoding]))) >= _MIN_KEY_BITS:
            neg_log2_p = min(
                -math.log2(randomness_p_value(token, encoding)), _GRID_HALVINGS
            )
            steps = math.floor(neg_log2_p * _GRID_STEPS_PER_HALVING)
            yield _Candidate(
                text_index,
                match,
                (encoding, band),
                0.5 ** (steps / _GRID_STEPS_PER_HALVING),
            )


def _list_candidates(rates: Mapping[int, float], texts: Texts) -> dict:
    candidates = [[] for _ in range(len(texts))]
    for text_index, match, family, p_value in _iter_candidates(rates, texts):
        candidates[text_index].append(
            (*family, p_value, xxhash.xxh3_64_digest(match[0].encode()))
        )
    return {"suspects": candidates}


def compute_fdr_cutoffs(
    documents: DataFrame, rates: Mapping[int, float] = DISCOVERY_RATES
) -> Cutoffs:
    """Compute the largest p-value at which tokens are dismissed, per encoding and length band.

    Each distinct token counts once, so duplicate documents do not affect the cutoffs.
    """
    candidates = map_text_batches(partial(_list_candidates, rates), _CANDIDATES_SCHEMA)[
        "suspects"
    ]
    distinct_candidates = documents.select(inline(candidates)).distinct()
    histogram = distinct_candidates.groupBy("encoding", "band", "p_value").count()
    counts_by_family = defaultdict(dict)
    for encoding, band, p_value, count in histogram.collect():
        counts_by_family[encoding, band][p_value] = count
    return {
        (encoding, band): benjamini_hochberg(counts, rates[band])
        for (encoding, band), counts in counts_by_family.items()
    }


def _find_secrets(rates: Mapping[int, float], cutoffs: Cutoffs, texts: Texts) -> dict:
    secrets_by_text = [[] for _ in range(len(texts))]
    for kind, (pattern, group, min_length) in SECRET_PATTERNS.items():
        for text_index, match in _matches(pattern, texts):
            if len(match[group]) >= min_length:
                secrets_by_text[text_index].append((kind, *match.span()))
    for text_index, match, family, p_value in _iter_candidates(rates, texts):
        if p_value > cutoffs.get(family, 0.0):
            secrets, (start, end) = secrets_by_text[text_index], match.span()
            # Merge overlapping substrings of the same token into one secret.
            if secrets and secrets[-1][0] == RANDOM and start < secrets[-1][2]:
                _, start, prev_end = secrets.pop()
                end = max(end, prev_end)
            secrets.append((RANDOM, start, end))
    return {
        "secrets": [
            sorted(secrets, key=lambda secret: secret[1]) for secrets in secrets_by_text
        ]
    }


def _redact(
    rates: Mapping[int, float], cutoffs: Cutoffs, mark: str, texts: Texts
) -> dict:
    def redact_text(text: str, secrets: list[tuple]) -> str:
        parts, cursor = [], 0
        for _, start, end in secrets:
            if start > cursor or not parts:
                parts.append(text[cursor:start])
            cursor = max(cursor, end)
        return mark.join([*parts, text[cursor:]])

    scan_results = zip(texts, _find_secrets(rates, cutoffs, texts)["secrets"])
    redacted = [
        redact_text(text.decode(errors="replace"), secrets) if secrets else None
        for text, secrets in scan_results
    ]
    return {"changed": redacted}


def secret_report(
    documents: DataFrame, rates: Mapping[int, float] = DISCOVERY_RATES
) -> DataFrame:
    """Return each document's ``secrets``: ``kind``, ``start`` and exclusive ``end`` in code points.

    Secrets are ordered by start, then by kind in ``SECRET_PATTERNS`` order, with ``random`` last.
    Secrets of different kinds may overlap, and an assignment's span includes the key name. There
    is one output row per input row, including duplicates and rows with a null id. A null or empty
    text has no secrets, and long texts are not truncated.
    """
    find_secrets = partial(_find_secrets, rates, compute_fdr_cutoffs(documents, rates))
    return report(documents, map_text_batches(find_secrets, _SECRETS_SCHEMA))


def redact_secrets(
    documents: DataFrame,
    mark: str = "[SECRET]",
    rates: Mapping[int, float] = DISCOVERY_RATES,
) -> DataFrame:
    """Replace each merged span that ``secret_report`` finds in ``text`` with ``mark``.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """
    redact = partial(_redact, rates, compute_fdr_cutoffs(documents, rates), mark)
    redacted = map_text_batches(redact, "changed string")["changed"]
    return documents.withColumn("text", coalesce(redacted, "text"))
