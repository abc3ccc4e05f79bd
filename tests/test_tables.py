from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, floor, input_file_name

from featurelab.runtime import create_local_df
from featurelab.sources import storage
from featurelab.sources.tables import Table
from featurelab.sources.timeline import HOURS_PER_PERIOD, Timeline
from tests.awkward_rows import at
from tests.helpers import damaged, get_physical_plan


def _rows(spark, *rows):
    return create_local_df(spark, rows, "key int, value string")


def _make_partitioned_table(spark, location):
    return Table(spark, location, section=floor(col("key") / 10))


def test_replace_hides_old_rows_without_deleting_their_files(spark, tmp_path):
    table = _make_partitioned_table(spark, tmp_path)
    table.replace(_rows(spark, (1, "old"), (11, "old")))
    table.replace(_rows(spark, (2, "new")))
    assert table.read().collect() == [(2, "new")]
    assert len(list(tmp_path.glob("_replaced/*/section=*/*.parquet"))) == 2


def test_uncommitted_write_is_not_visible(spark, tmp_path, monkeypatch):
    table = Table(spark, tmp_path)
    monkeypatch.setattr(Table, "_commit", lambda table, staging_dir: None)
    table.replace(_rows(spark, (1, "unfinished")))
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_reads_only_affected_partitions(spark, tmp_path):
    table = _make_partitioned_table(spark, tmp_path)
    table.append_new(_rows(spark, (1, "a"), (11, "b")), ["key"])
    with damaged(tmp_path.glob("section=0/*.parquet")):
        table.append_new(_rows(spark, (11, "again"), (12, "c"), (-25, "d")), ["key"])
    assert sorted(table.read().collect()) == [
        (-25, "d"),
        (1, "a"),
        (11, "b"),
        (12, "c"),
    ]


def test_append_does_not_commit_leftover_files_from_interrupted_write(spark, tmp_path):
    table = _make_partitioned_table(spark, tmp_path)
    table.append_new(_rows(spark), ["key"])
    _rows(spark, (1, "a")).write.parquet(
        str(tmp_path / "_temporary/0/task_1_0000_m_000000/section=0")
    )
    table.append_new(_rows(spark, (1, "a")), ["key"])
    assert table.read().collect() == [(1, "a")]


def test_upsert_replaces_all_rows_per_key_in_plain_parquet_and_prunes_partitions(
    spark, tmp_path
):
    table = _make_partitioned_table(spark, tmp_path)
    table.upsert(_rows(spark, (1, "a"), (11, "b"), (11, "c"), (12, "d")), ["key"])
    with damaged(tmp_path.glob("section=0/*.parquet")):
        for updates in ([(11, "e"), (21, "e")], [(21, "f"), (21, "g")]):
            table.upsert(_rows(spark, *updates), ["key"])
        assert sorted(table.rows_near(_rows(spark, (19, ""))).collect()) == [
            (11, "e"),
            (12, "d"),
        ]
    for df in (table.read(), spark.read.parquet(str(tmp_path)).drop("section")):
        assert sorted(df.collect()) == [
            (1, "a"),
            (11, "e"),
            (12, "d"),
            (21, "f"),
            (21, "g"),
        ]


@pytest.mark.parametrize(
    ("renames", "value"), [(1, "old"), (2, "new"), (5, "new"), (7, "new"), (8, "new")]
)
def test_upsert_is_atomic_when_interrupted_between_renames(
    spark, tmp_path, monkeypatch, renames, value
):
    table = _make_partitioned_table(spark, tmp_path)
    allowed_renames = iter(range(renames))
    original_move = storage.move_new
    table.replace(_rows(spark, (1, "old"), (11, "old")))

    def move_or_fail(*args):
        if next(allowed_renames, None) is None:
            raise InterruptedError
        original_move(*args)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(storage, "move_new", move_or_fail)
        table.upsert(_rows(spark, (1, "new"), (11, "new")), ["key"])
    assert sorted(table.read().collect()) == [(1, value), (11, value)]
    assert table.rows_near(_rows(spark, (11, ""))).collect() == [(11, value)]


def _make_timeline(spark, ticks):
    return Timeline(
        create_local_df(spark, ticks, "key string, time timestamp_ntz, price double"),
        ["key"],
        "time",
    )


def _make_lookups(spark, minutes, *keys):
    return create_local_df(
        spark, [(key, at(minutes)) for key in keys], "key string, asked timestamp_ntz"
    )


def test_timeline_reads_only_lookup_period_events_and_earlier_summaries(spark):
    ticks = [("busy", at(60 * hour), float(hour)) for hour in range(72)]
    timeline = _make_timeline(
        spark, [*ticks, ("quiet", at(-5000), 0.5), ("not asked", at(0), -1.0)]
    )
    pruned_files_df = timeline.table.filter(
        "price > 31 OR (summary = 0 AND price < 26)"
    ).select(input_file_name())
    with damaged({Path(urlparse(uri).path) for (uri,) in pruned_files_df.collect()}):
        for minutes, expected_prices in (
            (60 * 27, [0.5, 1, 7, 13, 19, *range(25, 32)]),
            (-(10**6), []),
        ):
            events_df = timeline.around(
                _make_lookups(spark, minutes, "busy", "quiet"), "asked"
            )
            assert sorted(row.price for row in events_df.collect()) == expected_prices
    assert (
        max(
            row.price
            for row in timeline.around(
                _make_lookups(spark, 10**6, "busy"), "asked"
            ).collect()
        )
        == 71
    )


def test_timeline_lookup_of_few_keys_avoids_shuffle(spark, many_tasks):
    timeline = _make_timeline(
        spark, [("asked", at(0), 1.0), ("not asked", at(0), 2.0), (None, at(0), 3.0)]
    )
    events_df = timeline.around(
        _make_lookups(spark, 1, "asked", "asked", None), "asked"
    )
    assert "hashpartitioning" not in get_physical_plan(events_df)
    assert events_df.collect() == [("asked", at(0), 1.0)]


def test_timeline_is_plain_parquet_and_grows_linearly_with_event_count(spark):
    timeline = _make_timeline(
        spark, [(f"key {n}", at(6 * HOURS_PER_PERIOD * n), 1.0) for n in range(200)]
    )
    (table_dir,) = {
        uri.partition("/summary=")[0] for uri in timeline.table.inputFiles()
    }
    assert spark.read.parquet(table_dir).count() == 400


def test_create_file_atomically_does_not_overwrite_existing_file(spark, tmp_path):
    location = str(tmp_path / "note")
    storage.create_file_atomically(spark, location, b"first")
    with pytest.raises(FileExistsError):
        storage.create_file_atomically(spark, location, b"second")
    assert storage.read_bytes(spark, location) == b"first"
