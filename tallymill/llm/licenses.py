"""Detect licence notices and SPDX tags in documents.

An Aho-Corasick automaton matches all phrases in a single pass over the normalised words, ignoring
case, punctuation and line breaks within a notice. A tag's value is read from the original text and
evaluated as an SPDX expression. No shuffle is required.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame

from tallymill.llm.license_expressions import (
    NO_GRANT,
    PERMISSIVE,
    RESTRICTIONS,
    evaluate,
    get_restriction_score,
    to_postfix,
)
from tallymill.llm.texts import (
    Texts,
    Words,
    map_text_batches,
    split_normalised_words,
    report,
)

SPDX_TAG = "spdx license identifier"
MALFORMED_TAG = "malformed-tag"
RIGHTS_RESERVED = "all-rights-reserved"

# Maps licence notice phrases, as lower-case words, to their labels.
BASE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICES = BASE_NOTICES | {
    "under the mit licence": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache org licenses license 2 0": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "boost software license": "bsl-1",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc0 1 0": "cc0",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution 4 0": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creativecommons org licenses by sa": "cc-by-sa",
    "creativecommons org licenses by nc": "cc-by-nc",
    "creativecommons org licenses by nd": "cc-by-nd",
    "free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": RIGHTS_RESERVED,
}

_TAG_VALUE = re.compile(rb"[ \t]*:([^\r\n]*)")
_FINDINGS_SCHEMA = (
    "n_words bigint, labels array<string>, score double, notices array<struct<"
    "word: bigint, phrase: string, labels: array<string>, restriction: double>>"
)


def _build_automaton(phrases: list[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
    automaton.make_automaton()
    return automaton


def _find_phrase_matches(
    automaton: ahocorasick.Automaton, words: Words
) -> Iterator[tuple]:
    """Yield (phrase, text index, first word index, end byte offset) for matches within one text."""
    tokens = words.spellings
    delimited_bytes = np.insert(tokens.codes, tokens.bounds, ord(" "))
    space_offsets = tokens.bounds + np.arange(len(tokens) + 1)
    for match_end, phrase in automaton.iter(
        delimited_bytes.tobytes().decode("latin-1")
    ):
        last_word = int(space_offsets.searchsorted(match_end)) - 1
        text_index = int(words.bounds.searchsorted(last_word, "right")) - 1
        first_word = last_word - phrase.count(" ") - int(words.bounds[text_index])
        if first_word >= 0:
            yield phrase, text_index, first_word, int(words.ends[last_word])


def _parse_spdx_tag(
    value: bytes, restrictions: Mapping[str, float]
) -> tuple[float, set[str]]:
    try:
        return evaluate(to_postfix(value.decode("ascii", "replace")), restrictions)
    except ValueError:
        return NO_GRANT, {MALFORMED_TAG}


def _score_notices(notices: list[dict]) -> float:
    license_notices = [
        notice for notice in notices if notice["labels"] != [RIGHTS_RESERVED]
    ]
    return max(
        (notice["restriction"] for notice in license_notices or notices), default=0.0
    )


def _scan(
    phrases: Mapping[str, str], restrictions: Mapping[str, float], texts: Texts
) -> dict:
    words = split_normalised_words(texts)
    matches = list(_find_phrase_matches(_build_automaton([SPDX_TAG, *phrases]), words))
    next_tag_ends = dict(
        pairwise(end for phrase, *_, end in matches if phrase == SPDX_TAG)
    )
    notices_by_text = defaultdict(list)
    for phrase, text_index, word_index, end in matches:
        limit = min(
            texts.bounds[text_index + 1], next_tag_ends.get(end, len(texts.data))
        )
        if phrase != SPDX_TAG:
            restriction = get_restriction_score(phrases[phrase], restrictions)
            labels = [phrases[phrase]]
        elif tag_match := _TAG_VALUE.match(texts.data, end, limit):
            restriction, labels = _parse_spdx_tag(tag_match[1], restrictions)
        else:
            continue
        notices_by_text[text_index].append(
            {
                "word": word_index,
                "phrase": phrase,
                "labels": sorted(labels),
                "restriction": restriction,
            }
        )
    notices = [notices_by_text[text_index] for text_index in range(len(texts))]
    return {
        "n_words": np.diff(words.bounds),
        "labels": [
            sorted({label for notice in text_notices for label in notice["labels"]})
            for text_notices in notices
        ],
        "score": list(map(_score_notices, notices)),
        "notices": notices,
    }


def _findings_column(
    phrases: Mapping[str, str], restrictions: Mapping[str, float]
) -> Column:
    return map_text_batches(partial(_scan, phrases, restrictions), _FINDINGS_SCHEMA)


def license_report(
    documents: DataFrame,
    phrases: Mapping[str, str] = NOTICES,
    restrictions: Mapping[str, float] = RESTRICTIONS,
) -> DataFrame:
    """Return each document's licence ``notices``, sorted ``labels`` and a ``score`` from 0 to 1.

    A notice's ``word`` is the zero-based index of its first word. The score is that of the most
    restrictive notice, or 0 if there are none. "All rights reserved" affects the score only when no
    licence is named, since many open-source notices begin with it. An unparseable tag is labelled
    ``malformed-tag`` and scores ``NO_GRANT``.

    Every input row produces one output row, including duplicates and rows without an id. A null or
    empty text has no words and no notices, and texts of any length are scanned in full.
    """
    return report(documents, _findings_column(phrases, restrictions))


def drop_restricted(
    documents: DataFrame,
    max_score: float = PERMISSIVE,
    phrases: Mapping[str, str] = NOTICES,
    restrictions: Mapping[str, float] = RESTRICTIONS,
) -> DataFrame:
    """Keep rows whose ``license_report`` score is at most ``max_score``, preserving all columns."""
    return documents.where(
        _findings_column(phrases, restrictions)["score"] <= max_score
    )
