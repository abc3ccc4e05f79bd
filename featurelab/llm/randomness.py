"""Statistical tests of whether a token was drawn uniformly at random from the alphabet of its encoding.

Each test returns a p-value: the probability that a random token would look at least as patterned. Words, names and
counters get p-values near 0, while real keys get p-values uniformly distributed between 0 and 1.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

# The alphabets of common encodings, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_letters,
    "base64": digits + ascii_letters + "+/",
    "base64url": digits + ascii_letters + "-_",
}


def _case_sign(character: str) -> int:
    return character.islower() - character.isupper()


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that contains all of the token's characters.

    Returns None if there is no such encoding, and for plain numbers and single-case words.
    """
    distinct_chars = set(token)
    if len({_case_sign(character) for character in distinct_chars}) < 2:
        return None
    return next(
        (
            name
            for name, alphabet in ALPHABETS.items()
            if distinct_chars.issubset(alphabet)
        ),
        None,
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the probability that a chi-squared variable with `dof` degrees of freedom exceeds `statistic`."""
    if statistic <= 0:
        return 1.0
    half_statistic, parity = statistic / 2, dof % 2
    shapes = (k + parity / 2 for k in range(dof // 2))
    series = sum(
        math.exp(
            shape * math.log(half_statistic) - half_statistic - math.lgamma(shape + 1)
        )
        for shape in shapes
    )
    return min(1.0, parity * math.erfc(math.sqrt(half_statistic)) + series)


def uniformity_test(observed: Counter, weights: Counter) -> float:
    """Run Pearson's chi-squared test of the observed counts against the proportions given by `weights`.

    A token has few characters per cell, which skews the statistic, so the p-value comes from a chi-squared
    distribution matched on mean, variance and skewness.
    """
    n, dof = observed.total(), len(weights) - 1
    statistic = (
        sum(count**2 / weights[category] for category, count in observed.items())
        * weights.total()
        / n
        - n
    )
    matched_dof = max(1, round(dof / (1 + dof / (2 * n)) ** 2))
    return chi_squared_tail(
        matched_dof + (statistic - dof) * math.sqrt(matched_dof / dof), matched_dof
    )


def runs_test(centred_indices: list[float]) -> float:
    """Test that adjacent characters switch between the halves of the alphabet with probability 1/2 (runs test)."""
    n_pairs = len(centred_indices) - 1
    n_sign_changes = sum(a * b < 0 for a, b in pairwise(centred_indices))
    return chi_squared_tail((2 * n_sign_changes - n_pairs) ** 2 / n_pairs, 1)


def serial_correlation_test(centred_indices: list[float], alphabet_size: int) -> float:
    """Test that the alphabet indices of adjacent characters are uncorrelated."""
    variance = (alphabet_size**2 - 1) / 12
    return chi_squared_tail(
        (sum(a * b for a, b in pairwise(centred_indices)) / variance) ** 2
        / (len(centred_indices) - 1),
        1,
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Combine the character uniformity, case uniformity, runs and serial correlation tests using Brown's method."""
    alphabet = ALPHABETS[encoding]
    centred_indices = [
        alphabet.index(character) - (len(alphabet) - 1) / 2 for character in token
    ]
    p_values = (
        uniformity_test(Counter(token), Counter(alphabet)),
        uniformity_test(
            Counter(map(_case_sign, token)), Counter(map(_case_sign, alphabet))
        ),
        runs_test(centred_indices),
        serial_correlation_test(centred_indices, len(alphabet)),
    )
    # The four tests are correlated, so they are weighted as three independent tests.
    return (
        chi_squared_tail(-2 * 3 / 4 * sum(map(math.log, p_values)), 2 * 3)
        if all(p_values)
        else 0.0
    )
