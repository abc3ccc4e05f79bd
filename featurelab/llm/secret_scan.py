"""Detect credentials using three fixed regex patterns and randomness tests on long tokens.

The tests can only fail to reject randomness, which often happens for short identifiers. The minimum p-value to report
is therefore calibrated on the distinct tokens of the whole corpus, per encoding and length bucket. It is the lowest
cut-off at which the estimated proportion of non-keys among the reported tokens stays within the false discovery rate.
If no cut-off qualifies, as when there are only identifiers, nothing is reported. The proportion is estimated in two
ways, and the larger estimate is used:

- Real keys have uniform p-values, so very few fall in the tail near 0. Non-keys become rarer towards 1, so no log2
  bucket of p-values holds more of them than a tail bucket does.
- The number of tokens with large p-values predicts how many keys to expect among those with small ones (Storey, 2002).
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    inline,
    lit,
    log2,
    map_from_arrays,
    transform,
)

from featurelab.llm.documents import select_texts
from featurelab.llm.randomness import randomness_p_value, infer_encoding
from featurelab.llm.words import map_text_batches
from featurelab.runtime import checkpoint

# Secret kind -> (regex whose last group captures the secret value, minimum length of that value).
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]

_SPAN_SCHEMA = "kind string, start int, end int, value_start int, encoding string, stratum string, p_value double"
_SCAN_SCHEMA = f"doc_id bigint, found array<struct<{_SPAN_SCHEMA}, covered boolean>>"


@dataclass(frozen=True)
class SecretScanConfig:
    """Settings for randomness-based secret detection.

    Tokens of at least `min_length` characters are tested. Candidate cut-offs are `sure_p_value` repeatedly doubled, or
    halved up to `halvings` times. The next `halvings` log2 buckets below the lowest cut-off form the tail.
    """

    min_length: int = 20
    false_discovery_rate: float = 0.05
    sure_p_value: float = 0.05
    halvings: int = 8


def _find_pattern_spans(kind: str, text: str) -> Iterator[tuple]:
    pattern, min_length = PATTERNS[kind]
    for match in re.finditer(pattern, text, re.ASCII):
        if len(match[match.lastindex]) >= min_length:
            yield kind, *match.span(), match.start(match.lastindex), None, None, None


def _stratum_key(token: str, encoding: str) -> str:
    """Build a stratum key from the encoding, the length in half-log2 buckets, and whether the token has a digit.

    Few identifiers contain a digit. There are fewer than 1,000 strata.
    """
    return f"{encoding}/{math.floor(2 * math.log2(len(token)))}/{any(map(str.isdigit, token))}"


def _score_matches(matches: Iterable[re.Match]) -> list[tuple]:
    return [
        (
            RANDOM,
            *match.span(),
            match.start(),
            encoding,
            _stratum_key(match[0], encoding),
            randomness_p_value(match[0], encoding),
        )
        for match in matches
        if (encoding := infer_encoding(match[0]))
    ]


def _score_tokens(pattern: str, sure_p_value: float, text: str) -> Iterator[tuple]:
    """Yield a span with a randomness p-value for each candidate token.

    A token with slashes may be a single key or a path containing one, so its segments replace it if they score higher.
    """
    for match in re.finditer(pattern, text):
        token_spans = _score_matches([match])
        segment_spans = (
            _score_matches(
                re.compile(pattern.replace("/", "")).finditer(text, *match.span())
            )
            if "/" in match[0]
            else []
        )
        yield from (
            token_spans
            if token_spans
            and all(
                token_spans[0][-1] >= min(span[-1], sure_p_value)
                for span in segment_spans
            )
            else segment_spans
        )


def _sort_and_flag_covered(spans: list[tuple]) -> Iterator[tuple]:
    """Yield the spans sorted by start, each with a flag for whether an earlier span contains it."""
    max_end = 0
    for span in sorted(spans, key=lambda span: span[1]):
        yield *span, span[2] <= max_end
        max_end = max(max_end, span[2])


def _scan_batch(settings: SecretScanConfig, rows: pa.RecordBatch) -> dict:
    token_pattern = f"[A-Za-z0-9+/_-]{{{settings.min_length},}}"
    detectors = [
        (pattern, partial(_find_pattern_spans, kind))
        for kind, (pattern, _) in PATTERNS.items()
    ]
    spans_by_row = [[] for _ in range(len(rows))]
    for pattern, find_spans in (
        *detectors,
        (token_pattern, partial(_score_tokens, token_pattern, settings.sure_p_value)),
    ):
        # Prefilter with Arrow's regex matcher: it returns no positions, but rules out texts many times faster.
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(rows["text"], pattern)
        ).to_pylist():
            spans_by_row[row_index] += find_spans(rows["text"][row_index].as_py())
    return {
        "doc_id": rows["doc_id"],
        "found": [list(_sort_and_flag_covered(spans)) for spans in spans_by_row],
    }


def _stratum_cut_off(histogram: Counter, settings: SecretScanConfig) -> float:
    """Return the p-value cut-off for one stratum, or infinity if none meets the false discovery rate.

    `histogram` counts the stratum's tokens by the number of halvings of `sure_p_value` needed to reach their p-value.
    """
    sure_p_value = settings.sure_p_value
    max_halvings = settings.halvings
    non_keys_per_bucket = (
        sum(count for halvings, count in histogram.items() if halvings > max_halvings)
        / max_halvings
    )

    def count_reported(halvings: int) -> int:
        return sum(count for bucket, count in histogram.items() if bucket <= halvings)

    for halvings in range(max_halvings, math.floor(math.log2(sure_p_value)), -1):
        cut_off = sure_p_value / 2**halvings
        n_tokens = count_reported(halvings)
        excess_tokens = (
            n_tokens - count_reported(0) * (1 - cut_off) / (1 - sure_p_value)
            if halvings > 0
            else 0
        )
        if (
            max(-math.log2(cut_off) * non_keys_per_bucket, excess_tokens)
            <= settings.false_discovery_rate * n_tokens
        ):
            return cut_off
    return math.inf


def _compute_cut_offs(
    scanned_df: DataFrame, settings: SecretScanConfig
) -> dict[str, float]:
    """Return the minimum p-value to report per stratum. Only one count per stratum and log2 bucket is collected."""
    sure_p_value = settings.sure_p_value
    histograms = defaultdict(Counter)
    tokens_df = scanned_df.select(inline("found")).filter(
        col("p_value") >= sure_p_value / 4**settings.halvings
    )
    bucket_counts_df = tokens_df.groupBy(
        "stratum", ceil(log2(sure_p_value / col("p_value")))
    ).agg(count_distinct("p_value"))
    for stratum, halvings, count in bucket_counts_df.collect():
        histograms[stratum][halvings] = count
    return {
        stratum: _stratum_cut_off(histogram, settings)
        for stratum, histogram in histograms.items()
    }


def find_secrets(
    docs: DataFrame, settings: SecretScanConfig = SecretScanConfig()
) -> DataFrame:
    """Return `doc_id` and a `secrets` array for each row, with secrets ordered by start and then by `KINDS` order.

    Each secret has a `kind` and the zero-based code point offsets [`start`, `end`) of its full match. To redact an
    assignment but keep the variable name, redact from `value_start`. Random secrets also have an `encoding` and a
    `p_value`. Spans of different kinds may overlap, but a random token already covered by a pattern match is not
    reported again. A null or empty text has no secrets. IDs are only passed through, so they may be null or duplicated.
    """
    scanned_df = checkpoint(
        map_text_batches(
            select_texts(docs), partial(_scan_batch, settings), _SCAN_SCHEMA
        )
    )
    cut_offs = _compute_cut_offs(scanned_df, settings)
    cut_off_by_stratum = map_from_arrays(
        lit([*cut_offs]), lit([*cut_offs.values()])
    ).cast("map<string, double>")

    def should_report(span: Column) -> Column:
        return (span.kind != RANDOM) | (
            (span.p_value >= cut_off_by_stratum[span.stratum]) & ~span.covered
        )

    secrets = transform(
        F.filter("found", should_report),
        lambda span: span.dropFields("stratum", "covered"),
    )
    return scanned_df.select("doc_id", secrets.alias("secrets"))
