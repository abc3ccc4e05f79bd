"""Tests for the URL filter. All URLs and list entries are synthetic."""

import random
from collections import Counter
from datetime import datetime, timedelta

import duckdb
from pyspark.sql.functions import col, lit

from featurelab.llm import jobs, sql
from featurelab.llm.url_filter import (
    ACTIONS,
    drop_blocked,
    evaluate_captures,
    build_validity_intervals,
)
from featurelab.runtime import create_local_df
from tests.helpers import get_physical_plan
from tests.llm.corpora import CONFLICTING_COLUMNS


def _timestamp_at(hours):
    return None if hours is None else datetime(2024, 1, 1) + timedelta(hours=hours)


def _make_entries(spark, rows):
    timestamped_rows = [
        (pattern, action, _timestamp_at(hours)) for pattern, action, hours in rows
    ]
    return create_local_df(
        spark,
        timestamped_rows,
        "pattern string, action string, listed_at timestamp_ntz",
    )


def _make_captures(spark, rows):
    timestamped_rows = [
        (number, url, _timestamp_at(hours))
        for number, (url, hours, *_) in enumerate(rows)
    ]
    captures = create_local_df(
        spark, timestamped_rows, "number int, url string, fetched_at timestamp_ntz"
    )
    return captures.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, "rule"))
    )


ENTRIES = [
    ("spam.example", "block", 10),
    ("spam.example", "block", 10),
    ("*.SPAM.example.", " Remove", 100),
    ("https://spam.example/", "block", 101),
    ("spam.example/help", "allow", 20),
    ("spam.example/help", "remove", 21),
    ("tie.example", "allow", 0),
    ("tie.example", "block", 0),
    ("2.3.4", "block", 0),
    ("[::1]", "block", 0),
    *(
        (None, "block", 0),
        ("", "block", 0),
        ("fine.example", None, 0),
        ("fine.example", "block", None),
    ),
]
CAPTURES = [
    ("http://spam.example", 9.99, False),
    ("http://spam.example", 10, True),
    ("http://spam.example", 10, True),
    ("HTTPS://user@WWW.Spam.Example.:8080/a//b?c#d", 99, True),
    ("http://spam.example/", 100, False),
    ("spam.example/" + "deep/" * 20_000, 5000, True),
    ("http://spam.example/help/faq", 20.5, False),
    ("http://spam.example/help/faq", 21, True),
    ("http://spam.example/helpful", 20.5, True),
    ("http://notspam.example", 50, False),
    ("http://spam.example@fine.example/spam.example?spam.example", 50, False),
    ("http://tie.example", 0, True),
    ("http://1.2.3.4/", 1, False),
    ("http://[::1]:80/", 1, True),
    *(
        ("http://spam.example", None, False),
        (None, 50, False),
        ("", 50, False),
        (":::/ /", 50, False),
    ),
]


def test_builds_validity_intervals_from_entries(spark):
    intervals = build_validity_intervals(_make_entries(spark, ENTRIES)).where(
        col("rule").startswith("spam")
    )
    validity_cols = (
        col(name).cast("timestamp_ntz") for name in ("valid_from", "valid_to")
    )
    assert set(intervals.select("rule", "action", *validity_cols).collect()) == {
        ("spam.example", "block", _timestamp_at(10), _timestamp_at(100)),
        ("spam.example", "block", _timestamp_at(101), None),
        ("spam.example/help", "allow", _timestamp_at(20), _timestamp_at(21)),
    }


def test_captures_are_evaluated_as_of_fetch_time(spark):
    result = evaluate_captures(
        _make_captures(spark, CAPTURES), _make_entries(spark, ENTRIES)
    )
    rows = result.orderBy("number").collect()
    assert [row.blocked for row in rows] == [blocked for *_, blocked in CAPTURES]
    assert (rows[6].rule, rows[6].action, rows[6]["dotted.name"]) == (
        "spam.example/help",
        "allow",
        "dotted.name",
    )
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_skewed_host_with_long_history_matches_list_replay(
    spark, large_lookups, many_tasks
):
    rng = random.Random(0)
    patterns = ["a.hot.example/x", "a.hot.example", "hot.example/x", "hot.example"]
    entries = [
        (rng.choice(patterns), rng.choice(ACTIONS), rng.randrange(200))
        for _ in range(150)
    ]
    fetches = [(rng.choice(patterns), rng.randrange(-5, 210)) for _ in range(600)]

    def is_blocked(url, fetched_at):
        for pattern in (pattern for pattern in patterns if pattern in url):
            history = [
                (listed_at, ACTIONS.index(action), action)
                for p, action, listed_at in entries
                if p == pattern and listed_at <= fetched_at
            ]
            if history and max(history)[2] != "remove":
                return max(history)[2] == "block"
        return False

    captures = _make_captures(spark, fetches)
    allowed = drop_blocked(captures, _make_entries(spark, entries))
    assert allowed.dtypes == captures.dtypes
    assert Counter(row.number for row in allowed.collect()) == Counter(
        n for n, f in enumerate(fetches) if not is_blocked(*f)
    )


def test_handles_empty_tables(spark):
    assert drop_blocked(
        _make_captures(spark, CAPTURES), _make_entries(spark, [])
    ).count() == len(CAPTURES)
    assert (
        evaluate_captures(
            _make_captures(spark, []), _make_entries(spark, ENTRIES)
        ).collect()
        == []
    )


def test_job_matches_sql(spark, tmp_path):
    rng, conn = random.Random(1), duckdb.connect()
    patterns = [
        "a.hot.example/x/y",
        "a.hot.example",
        "b.hot.example/xy",
        "hot.example/x",
        "hot.example",
    ]
    entries = [
        (rng.choice(patterns), rng.choice(ACTIONS), rng.randrange(90))
        for _ in range(60)
    ]
    fetches = [(rng.choice(patterns), rng.randrange(-5, 100)) for _ in range(200)]
    captures = _make_captures(spark, CAPTURES + fetches).select(
        "number", "url", "fetched_at"
    )
    for name, df in {
        "captures": captures,
        "list_entries": _make_entries(spark, ENTRIES + entries),
    }.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
        conn.read_parquet(f"{tmp_path}/{name}.parquet/*.parquet").create_view(name)
    validity_cols = {
        name: col(name).cast("timestamp_ntz") for name in ("valid_from", "valid_to")
    }
    actual = jobs.url_filter(spark, str(tmp_path)).withColumns(validity_cols)
    expected = conn.sql(sql.CAPTURES_EVALUATED_AT_FETCH_TIME)
    assert actual.columns == expected.columns
    assert Counter(map(tuple, actual.collect())) == Counter(expected.fetchall())
