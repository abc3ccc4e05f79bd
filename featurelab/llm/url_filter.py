"""Filter web captures against block and allow lists as of their fetch time, using built-in DataFrame operations.

A list is a changelog of timestamped entries. Each has a `pattern` (a domain with an optional path) and an `action`:
`block`, `allow`, or `remove` to delete the pattern from the list. A pattern also matches its subdomains and subpaths,
on whole domain labels and whole path segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    btrim,
    call_function,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    lead,
    least,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    substring_index,
    to_date,
    transform,
    trim,
    when,
    zeroifnull,
)

from featurelab.llm.documents import (
    computed_once,
    restore_columns,
    alias_passthrough_columns,
    materialize,
    workspace,
)
from featurelab.operators.joins import attach, get_latest_as_of

# In ascending order of precedence, for entries with the same pattern and timestamp.
ACTIONS = ["remove", "allow", "block"]
# Matches an optional scheme and user, the host, an optional port, and the path.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"


def _parse_host(url_col: str) -> Column:
    return btrim(lower(regexp_extract(url_col, _URL_PATTERN, 1)), lit("*."))


def _parse_path_segments(url_col: str) -> Column:
    return array_remove(split(regexp_extract(url_col, _URL_PATTERN, 2), "/"), "")


def _parse_timestamp(time_col: str) -> Column:
    return col(time_col).try_cast("timestamp")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries (`pattern`, `action`, `listed_at`) into `rule`, `action`, `valid_from` and `valid_to`.

    An entry is valid from its timestamp (inclusive) until the next entry for its pattern (exclusive); `valid_to` is
    null for the latest. On equal timestamps, `block` overrides `allow`, which overrides `remove`. Entries without a
    host, a timestamp or a known action are ignored. The next entry is found within each day and then across days, so
    no single task has to process a rule's full history.
    """
    priority = array_position(lit(ACTIONS), lower(trim("action"))).cast("int")
    changes = (
        entries.filter(
            (_parse_host("pattern") != "")
            & _parse_timestamp("listed_at").isNotNull()
            & (priority > 0)
        )
        .groupBy(
            concat_ws(
                "/", _parse_host("pattern"), _parse_path_segments("pattern")
            ).alias("rule"),
            _parse_timestamp("listed_at").alias("valid_from"),
        )
        .agg(element_at(lit(ACTIONS), F.max(priority)).alias("action"))
        .withColumn("day", to_date("valid_from"))
    )
    next_day_change = lead(F.min("valid_from")).over(
        Window.partitionBy("rule").orderBy("day")
    )
    same_day_change = lead("valid_from").over(
        Window.partitionBy("rule", "day").orderBy("valid_from")
    )
    return (
        changes.join(
            changes.groupBy("rule", "day").agg(next_day_change.alias("next_day")),
            ["rule", "day"],
        )
        .select(
            "rule",
            "action",
            "valid_from",
            coalesce(same_day_change, "next_day").alias("valid_to"),
        )
        .filter(col("action") != "remove")
    )


def _rule_depths(rule_col: str) -> tuple[Column, Column]:
    """Return the number of domain labels and the number of path segments in a rule."""
    return (
        size(split(substring_index(rule_col, "/", 1), r"\.")),
        size(split(rule_col, "/")) - 1,
    )


def _match_rules(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each fetch to every `rule` that matches its URL, regardless of when the rule was active."""
    # Domain suffixes and path prefixes longer than the deepest rule cannot match, so skip them.
    max_labels, max_segments = intervals.agg(
        *(zeroifnull(F.max(depth)) for depth in _rule_depths("rule"))
    ).first()
    parsed = computed_once(
        fetches, host=_parse_host("address"), segments=_parse_path_segments("address")
    )
    n_labels = sequence(
        lit(1), least(size(split("host", r"\.")), lit(max(max_labels, 1)))
    )
    n_segments = sequence(lit(0), least(size("segments"), lit(max_segments)))
    is_numeric = col("host").rlike(r"^[0-9.]+$")
    domains = transform(
        n_labels, lambda n: call_function("substring_index", col("host"), lit("."), -n)
    )
    candidates = (
        parsed.withColumn(
            "domain", explode(when(is_numeric, array("host")).otherwise(domains))
        )
        .withColumn("depth", explode(n_segments))
        .select(
            "address",
            "instant",
            concat_ws("/", "domain", F.slice("segments", 1, col("depth"))).alias(
                "rule"
            ),
        )
    )
    return attach(candidates, intervals.select("rule").distinct(), ["rule"], "inner")


def _find_most_specific_entries(fetches: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the most specific active `entry` for each `address` and `instant` that has a match."""
    intervals = materialize(build_validity_intervals(entries), "list-intervals")
    matches = materialize(_match_rules(fetches, intervals), "listed-fetches")
    rule_versions = intervals.select(
        "rule", "valid_from", struct("action", "valid_to").alias("interval")
    )
    active = get_latest_as_of(
        matches, rule_versions, ["rule"], "instant", "valid_from"
    ).filter(
        "valid_from IS NOT NULL AND (`interval`.valid_to IS NULL OR instant < `interval`.valid_to)"
    )
    entry = struct(
        array(*_rule_depths("rule")).alias("depths"), "rule", "valid_from", "interval.*"
    )
    return (
        matches.join(active, ["rule", "instant"])
        .groupBy("address", "instant")
        .agg(F.max(entry).alias("entry"))
    )


def _with_matching_entry(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Left join each capture to its most specific active `entry`."""
    join_keys = {
        "address": col("url").cast("string"),
        "instant": _parse_timestamp("fetched_at"),
    }
    keyed = alias_passthrough_columns(captures, "url", "fetched_at").withColumns(
        join_keys
    )
    with workspace(captures.sparkSession):
        return attach(
            keyed,
            _find_most_specific_entries(keyed.select(*join_keys).dropna(), entries),
            list(join_keys),
        )


def evaluate_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Evaluate every capture (`url`, `fetched_at`) against the entries that were active when it was fetched.

    Returns the input columns plus `blocked` and the `rule`, `action`, `valid_from` and `valid_to` of the matching
    entry; existing columns with these names are replaced. The rule with the longest domain takes precedence, then the
    one with the longest path. Scheme, user, port, query, fragment and host case are ignored.

    A capture with a null or empty URL or a null timestamp matches nothing and is not blocked. An empty list blocks
    nothing. Duplicate rows are preserved. See `build_validity_intervals` for invalid and conflicting entries.
    """
    result_cols = {"blocked": col("entry.action").eqNullSafe("block")}
    result_cols |= {
        name: col(f"entry.{name}")
        for name in ("rule", "action", "valid_from", "valid_to")
    }
    joined = _with_matching_entry(captures, entries)
    input_cols = [
        joined[i].alias(name)
        for i, name in enumerate(captures.columns)
        if name.lower() not in result_cols
    ]
    return joined.select(
        *input_cols, *(column.alias(name) for name, column in result_cols.items())
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the rows that `evaluate_captures` does not mark as blocked, with their original columns."""
    return restore_columns(
        _with_matching_entry(captures, entries).filter(
            ~col("entry.action").eqNullSafe("block")
        ),
        captures,
    )
