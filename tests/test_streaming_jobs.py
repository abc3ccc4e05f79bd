from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from featurelab.plans.photos.sql import LABELLED_SCAN
from featurelab.sources.tables import Table
from featurelab.streaming import media, options, sql
from tests import by_hand
from tests.awkward_rows import PHOTOS, TABLES
from tests.helpers import assert_matches_sql, write_tables

STREAMS = {
    "option_csv_lines": (options.stream_option_features, sql.OPTION_FEATURES),
    "spot_prices": (options.stream_live_prices, sql.LIVE_PRICES),
    "option_history": (options.stream_contract_outcomes, sql.CONTRACT_OUTCOMES),
    "put_chains": (options.stream_current_put_chains, sql.CURRENT_PUT_CHAINS),
    "price_requests": (options.stream_request_valuation, sql.REQUEST_VALUATION),
    "video_frames": (media.stream_frame_sampling, sql.SAMPLED_FRAMES),
}


def _run_with_restart(spark, job, feed, tmp_path):
    """Run the job on every other row, then append the rest and restart it, splitting duplicates across runs."""
    input_dir = write_tables(tmp_path / "input", **(TABLES | {feed: TABLES[feed][::2]}))
    job(spark, input_dir, str(tmp_path / "output"))
    write_tables(input_dir, **{feed: TABLES[feed][1::2]})
    return job(spark, input_dir, str(tmp_path / "output"))


@pytest.mark.parametrize("feed", STREAMS)
def test_replayed_table_matches_sql(spark, sample, feed, tmp_path):
    job, expected = STREAMS[feed]
    assert_matches_sql(job(spark, sample, str(tmp_path)), sample, expected)
    assert {path.name for path in tmp_path.glob("checkpoints/*/commits/[0-9]")} == {
        "0",
        "1",
        "2",
    }


@pytest.mark.parametrize("feed", STREAMS)
def test_resumed_stream_matches_sql(spark, awkward, feed, tmp_path):
    job, expected = STREAMS[feed]
    assert_matches_sql(_run_with_restart(spark, job, feed, tmp_path), awkward, expected)


@pytest.mark.parametrize("feed", ["spot_prices", "option_csv_lines"])
def test_stream_starts_with_empty_source_directory(spark, feed, tmp_path):
    job, _ = STREAMS[feed]
    (tmp_path / f"{feed}.parquet").mkdir()
    assert job(spark, str(tmp_path)).count() == 0


def test_restart_fails_when_single_file_source_has_changed(spark, tmp_path):
    def write_source_file(ticks):
        (file,) = Path(write_tables(tmp_path / "new", spot_prices=ticks)).glob(
            "*/*.parquet"
        )
        file.replace(tmp_path / "spot_prices.parquet")

    write_source_file(TABLES["spot_prices"][:1])
    for _ in range(2):
        assert (
            options.stream_live_prices(spark, str(tmp_path), str(tmp_path / "output"))
            .first()
            .price
            == 140
        )
    write_source_file(TABLES["spot_prices"])
    with pytest.raises(ValueError, match="has changed since this stream began"):
        options.stream_live_prices(spark, str(tmp_path), str(tmp_path / "output"))


def test_frame_sampling_matches_sql_when_videos_table_is_too_large_to_broadcast(
    spark, awkward, large_lookups, many_tasks
):
    assert_matches_sql(
        media.stream_frame_sampling(spark, awkward), awkward, sql.SAMPLED_FRAMES
    )


def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, awkward, tmp_path, monkeypatch
):
    original_upsert = Table.upsert

    def upsert_then_fail(table, changes, keys):
        original_upsert(table, changes, keys)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patched.setattr(Table, "upsert", upsert_then_fail)
        options.stream_contract_outcomes(spark, awkward, str(tmp_path))
    assert_matches_sql(
        options.stream_contract_outcomes(spark, awkward, str(tmp_path)),
        awkward,
        sql.CONTRACT_OUTCOMES,
    )
    assert "RocksDB" in (tmp_path / "checkpoints/contracts/offsets/0").read_text()


def test_contract_outcomes_write_one_file_per_partition_and_handle_null_and_nan_quotes(
    spark, tmp_path
):
    def make_quote(strike, month, **overrides):
        return {
            "ticker": "AAA",
            "expire_date": date(2024, month, 15),
            "strike": strike,
            "dte": 3.0,
        } | overrides

    quotes = [
        make_quote(float(strike), month) for strike in range(40) for month in (1, 2)
    ]
    null_quotes = [
        make_quote(None, 1),
        make_quote(1.0, 1, expire_date=None),
        make_quote(1.0, 1, ticker=None),
        make_quote(0.5, 2, dte=None),
    ]
    expiry_quotes = [
        make_quote(2.0, 1, dte=0.0, p_last=0.5),
        make_quote(3.0, 1, dte=0.0, p_last=float("nan")),
    ]
    for batch in (quotes + null_quotes, [], quotes[:30] + expiry_quotes * 2):
        input_dir = write_tables(tmp_path / "input", option_history=batch)
    outcomes_df = options.stream_contract_outcomes(
        spark, input_dir, str(tmp_path / "output")
    )
    assert_matches_sql(
        outcomes_df,
        input_dir,
        f"FROM ({sql.CONTRACT_OUTCOMES}) WHERE ticker IS NOT NULL",
    )
    files_per_partition = Counter(
        path.parent for path in tmp_path.glob("output/contracts/section=*/*.parquet")
    )
    assert list(files_per_partition.values()) == [1, 1]


def test_conflict_in_later_batch_removes_strike(spark, tmp_path):
    original, unrelated, conflicting = (
        TABLES["put_chains"][index] for index in (6, 0, 7)
    )
    for batch, expected_strikes in (
        ([original, unrelated], [165, 180]),
        ([conflicting, unrelated], [165]),
    ):
        input_dir = write_tables(tmp_path / "input", put_chains=batch)
        current_df = options.stream_current_put_chains(
            spark, input_dir, str(tmp_path / "output")
        )
        assert sorted(row.strike for row in current_df.collect()) == expected_strikes


def test_image_stream_scores_valid_images_and_flags_invalid_files(
    spark, awkward, tmp_path
):
    result_df = _run_with_restart(
        spark, media.stream_image_scoring, "image_files", tmp_path
    )
    assert_matches_sql(
        result_df.select("path", "status"),
        awkward,
        f"SELECT path, status FROM ({LABELLED_SCAN})",
    )
    for row in result_df.collect():
        if row.status == "ok":
            expected_p_cracked = np.exp(
                by_hand.image_log_probabilities(awkward, "b", PHOTOS[row.path])
            )[0]
            assert row.p_cracked == pytest.approx(expected_p_cracked, abs=1e-9)
            assert row.predicted_class == (
                "cracked" if expected_p_cracked >= 0.5 else "intact"
            )
        else:
            assert (row.p_cracked, row.predicted_class) == (None, None)
