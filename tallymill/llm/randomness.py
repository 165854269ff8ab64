"""Statistical tests of whether a token could have been drawn at random from its alphabet.

Each test returns a p-value: the probability that a random token of the same length gives a result
at least as extreme.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Alphabets used to encode keys, smallest first, each split into its character classes.
ENCODINGS = {
    "decimal": (digits,),
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits, ascii_uppercase, ascii_lowercase, "+/"),
    "base64url": (digits, ascii_uppercase, ascii_lowercase, "-_"),
}

_ALPHABETS = {name: frozenset("".join(classes)) for name, classes in ENCODINGS.items()}
_MIN_P_VALUE = 1e-300


def infer_encoding(token: str) -> str | None:
    """Return the smallest encoding that contains all of the token's characters, or None.

    Letter-only tokens count as base62; otherwise plain words would match a single-case encoding.
    """
    if token.isalpha():
        return "base62"
    return next(
        (name for name, alphabet in _ALPHABETS.items() if alphabet.issuperset(token)),
        None,
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared upper tail probability for ``dof`` degrees of freedom."""
    if statistic <= 0 or not dof:
        return 1.0
    half = statistic / 2
    powers = (dof % 2 / 2 + step for step in range(dof // 2))
    tail = sum(math.exp(k * math.log(half) - half - math.lgamma(k + 1)) for k in powers)
    return min(1.0, tail + dof % 2 * math.erfc(math.sqrt(half)))


def _chi_squared_statistic(counts: Sequence[int], weights: Sequence[int]) -> float:
    """Compute the chi-squared statistic with expected counts proportional to ``weights``."""
    scale = sum(counts) / sum(weights)
    expected = [weight * scale for weight in weights]
    return sum((count - mean) ** 2 / mean for count, mean in zip(counts, expected))


def uniformity_tests(token: str, classes: Sequence[str]) -> tuple[float, float]:
    """Return p-values for uniform character frequencies between and within character classes.

    These are the two independent components of the chi-squared test. A short token has too few
    characters for the second, but a lack of digits or capitals still identifies it as a word.
    """
    char_counts = Counter(token)
    counts = [
        [char_counts.get(char, 0) for char in char_class] for char_class in classes
    ]
    chi2_between = _chi_squared_statistic(
        list(map(sum, counts)), list(map(len, classes))
    )
    nonempty_groups = list(filter(any, counts))
    chi2_within = sum(
        _chi_squared_statistic(group, [1] * len(group)) for group in nonempty_groups
    )
    dof = sum(len(group) - 1 for group in nonempty_groups)
    return chi_squared_tail(chi2_between, len(classes) - 1), chi_squared_tail(
        chi2_within, dof
    )


def runs_test(values: Sequence[int], alphabet_size: int) -> float:
    """Test whether values switch between halves of an even-sized alphabet with probability 0.5."""
    n_pairs = len(values) - 1
    n_switches = sum(
        (2 * a < alphabet_size) != (2 * b < alphabet_size) for a, b in pairwise(values)
    )
    deviation = max(0.0, abs(n_switches - n_pairs / 2) - 0.5)
    return chi_squared_tail(4 * deviation**2 / n_pairs, 1)


def serial_correlation_test(values: Sequence[int], alphabet_size: int) -> float:
    """Test whether consecutive values are uncorrelated."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size**2 - 1) / 12
    product_sum = sum((a - mean) * (b - mean) for a, b in pairwise(values))
    return chi_squared_tail((product_sum / variance) ** 2 / (len(values) - 1), 1)


def randomness_p_value(token: str, encoding: str) -> float:
    """Combine the p-values of all tests with Fisher's method; a small result means not random."""
    alphabet = "".join(ENCODINGS[encoding])
    values = list(map(alphabet.index, token))
    p_values = (
        *uniformity_tests(token, ENCODINGS[encoding]),
        runs_test(values, len(alphabet)),
        serial_correlation_test(values, len(alphabet)),
    )
    statistic = -2 * sum(math.log(max(p_value, _MIN_P_VALUE)) for p_value in p_values)
    return max(chi_squared_tail(statistic, 2 * len(p_values)), _MIN_P_VALUE)


def benjamini_hochberg(counts: Mapping[float, int], fdr: float) -> float:
    """Return the largest p-value to reject at false discovery rate ``fdr``, given a histogram."""
    total, rank, cutoff = sum(counts.values()), 0, 0.0
    for p_value, count in sorted(counts.items()):
        rank += count
        if p_value <= fdr * rank / total:
            cutoff = p_value
    return cutoff
