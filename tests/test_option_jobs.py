import math
from collections import Counter

import pytest

from featurelab.plans.options import (
    deliveries,
    exploration,
    features,
    market,
    outcomes,
    requests,
    sql,
    valuation,
)
from featurelab.sources.inputs import read_input
from featurelab.sources.tables import Table
from tests import awkward_rows
from tests.helpers import (
    assert_matches_sql,
    by_job,
    damaged,
    merged,
    get_physical_plan,
    run_sql,
    read_parquet_export,
    read_csv_export,
)

JOBS_WITH_SQL = [
    (deliveries.option_csv_ingest, sql.CSV_INGEST),
    (deliveries.option_csv_file_audit, sql.CSV_FILE_AUDIT),
    (deliveries.option_csv_type_inference, sql.CSV_TYPE_INFERENCE),
    (deliveries.option_history_upsert, sql.HISTORY_UPSERT),
    (exploration.option_history_profile, sql.HISTORY_PROFILE),
    (exploration.expiry_dates_first_seen, sql.EXPIRY_DATES_FIRST_SEEN),
    (exploration.option_history_sorted, sql.HISTORY_SORTED),
    (exploration.expected_move_filter, sql.EXPECTED_MOVE_FILTER),
    (exploration.premium_correlation_ranking, sql.PREMIUM_CORRELATION_RANKING),
    (exploration.option_correlation_matrix, sql.CORRELATION_MATRIX),
    (features.option_feature_export, sql.FEATURE_EXPORT),
    (features.option_standard_features, sql.STANDARD_FEATURES),
    (features.option_complete_rows, sql.COMPLETE_ROWS),
    (features.option_scaled_matrix, sql.SCALED_MATRIX),
    (market.put_chain_cleaning, sql.CHAIN_CLEANING),
    (outcomes.itm_at_expiry_labels, sql.ITM_AT_EXPIRY_LABELS),
    (outcomes.option_expiry_dataset, sql.EXPIRY_DATASET),
    (requests.request_expiry_calendar, sql.EXPIRY_CALENDAR),
    (requests.put_chain_lookup, sql.CHAIN_LOOKUP),
    (requests.put_request_valuation, sql.REQUEST_VALUATION),
    (requests.put_request_features, sql.REQUEST_FEATURES),
    (valuation.put_fair_prices, sql.FAIR_PRICES),
    (valuation.put_greeks, sql.GREEKS),
    (valuation.fair_price_errors, sql.FAIR_PRICE_ERRORS),
]


@pytest.mark.parametrize(("job", "expected"), JOBS_WITH_SQL, ids=by_job)
def test_job_matches_sql(spark, data_dir, job, expected):
    assert_matches_sql(job(spark, data_dir), data_dir, expected)


def test_lookups_match_sql_when_too_large_to_broadcast(
    spark, sample, large_lookups, many_tasks
):
    assert_matches_sql(
        requests.put_chain_lookup(spark, sample), sample, sql.CHAIN_LOOKUP
    )
    assert_matches_sql(
        outcomes.itm_at_expiry_labels(spark, sample), sample, sql.ITM_AT_EXPIRY_LABELS
    )


def test_requests_concentrated_on_one_timestamp_use_skew_join(
    spark, awkward, many_tasks, session_settings
):
    session_settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "id AS request_id",
        "TIMESTAMP_NTZ '2024-11-18 10:05:00' + make_dt_interval(0, 0, 0, id div 19990) AS requested_at",
        "if(id < 19995, 'AAA', 'BBB') AS ticker",
        "2024 AS exp_year",
        "12 AS exp_month",
        "int(18 + id div 19999) AS exp_day",
        "165D AS strike",
    )
    market_data = requests.MarketData.read(spark, awkward)
    joined_df = requests.join_market_as_of(
        requests.parse_requests(skewed_df), market_data.snapshots, market_data.ticks
    )
    assert Counter(row.spot for row in joined_df.collect()) == {160: 19_995, None: 5}
    assert get_physical_plan(joined_df).count("skew=true") == 2


def test_prices_and_greeks_match_known_values(spark, awkward):
    prices = valuation.put_fair_prices(spark, awkward).where("quote_id = 100").first()
    greeks = {
        row.mode: row[2:]
        for row in valuation.put_greeks(spark, awkward)
        .where("quote_id = 100")
        .collect()
    }
    assert prices[1:] == pytest.approx((9.240570, 8.293949), abs=1e-6)
    assert greeks["as_written"] == pytest.approx(
        (-0.481086, 0.028958, 18.279141, -115.066987, -7.086111), abs=1e-6
    )
    assert greeks["standard"] == pytest.approx(
        (-0.618080, 0.027711, 17.492161, -30.315392, -8.809866), abs=1e-6
    )


def test_pricing_prunes_columns_and_avoids_python_udfs_and_shuffles(spark, sample):
    plan = get_physical_plan(valuation.put_fair_prices(spark, sample))
    assert not any(
        token in plan for token in ("Exchange", "Python", "Arrow", "c_delta", "p_bid")
    )


def test_expiry_filter_is_pushed_down_to_scan(spark, sample):
    assert "LessThan(dte,60.0)" in get_physical_plan(
        features.option_stable_split(spark, sample)
    )


def test_matrix_inputs_resolve_by_position_name_or_range(spark, awkward, tmp_path):
    matrix_df = features.option_scaled_matrix(
        spark, awkward, str(tmp_path), inputs=["2", "dte", "strike:p_ask"]
    )
    assert_matches_sql(
        matrix_df,
        awkward,
        f"SELECT * REPLACE (features[:5] AS features) FROM ({sql.SCALED_MATRIX})",
    )
    assert read_parquet_export(spark, tmp_path, "extents").where(
        "column_name = 'dte'"
    ).first() == ("dte", -1, 59.99)


def _write_vendor_file(path, header, lines):
    path.write_text(
        "\r\n".join([awkward_rows.BYTE_ORDER_MARK + header, *lines]), encoding="utf-8"
    )
    return str(path)


def test_export_accepts_vendor_csv_and_overwrites_on_rerun(spark, tmp_path):
    make_line = awkward_rows.vendor_line
    lines = [
        make_line(expire_date="2024/12/18"),
        make_line(strike=170, p_last="#DIV/0!"),
        make_line(dte=60),
    ]
    vendor_csv = _write_vendor_file(
        tmp_path / "quotes.csv", awkward_rows.VENDOR_HEADER, lines
    )
    for _ in range(2):
        features.option_feature_export(
            spark, "", str(tmp_path), vendor_csv=vendor_csv, ticker="AAA"
        )
    rows = (
        read_csv_export(spark, tmp_path, "option_features")
        .orderBy("quote_id")
        .collect()
    )
    assert [(r.ticker, r.expire_date, r.p_int_value, r.p_ext_value) for r in rows] == [
        ("AAA", awkward_rows.EXPIRY, 5, 3),
        ("AAA", awkward_rows.EXPIRY, 10, None),
    ]
    assert rows[0].p_0 == pytest.approx(986.666667)


def test_export_reports_missing_vendor_column(spark, tmp_path):
    vendor_csv = _write_vendor_file(
        tmp_path / "quotes.csv",
        awkward_rows.VENDOR_HEADER.replace("C_VEGA", "OTHER"),
        [],
    )
    with pytest.raises(ValueError, match="c_vega"):
        features.option_feature_export(spark, "", vendor_csv=vendor_csv, ticker="AAA")


def test_csv_ingest_is_idempotent(spark, awkward, tmp_path):
    deliveries.option_csv_ingest(spark, awkward, str(tmp_path))
    assert_matches_sql(
        deliveries.option_csv_ingest(spark, awkward, str(tmp_path)),
        awkward,
        sql.CSV_INGEST,
    )
    reason_counts = Counter(
        row.reason for row in merged(spark, tmp_path, "rejected_lines").collect()
    )
    assert reason_counts == {"wrong_width": 3, "bad_key": 7}


def test_upsert_is_atomic_and_handles_out_of_order_deliveries(
    spark, awkward, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    lines_df = read_input(spark, awkward, "option_csv_lines")
    deliveries.store_history(features.read_history(spark, awkward), output_dir)
    initial_rows = set(merged(spark, output_dir, "current_quotes").collect())

    def interrupt_commit(table, staged):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_commit", interrupt_commit)
        deliveries.upsert_deliveries(lines_df, output_dir)
    assert set(merged(spark, output_dir, "current_quotes").collect()) == initial_rows

    for file_filter in ("file_id >= 2", "file_id = 1"):
        current_df = deliveries.upsert_deliveries(
            lines_df.where(file_filter), output_dir
        )
    expected = f"SELECT * EXCLUDE action FROM ({sql.HISTORY_UPSERT})"
    assert_matches_sql(
        current_df.select("ticker", *deliveries.QUOTE_FIELDS), awkward, expected
    )
    assert_matches_sql(
        deliveries.option_history_upsert(spark, awkward, output_dir),
        awkward,
        sql.HISTORY_UPSERT,
    )
    assert read_parquet_export(spark, output_dir, "rejected_history").count() == 5


def test_upsert_reads_only_affected_weekly_partitions(spark, awkward, tmp_path):
    history_df = features.read_history(spark, awkward)
    next_week_df = history_df.withColumn(
        "quote_unixtime", history_df.quote_unixtime + deliveries.SECONDS_PER_SECTION
    )
    deliveries.store_history(history_df.union(next_week_df), str(tmp_path))
    with damaged(tmp_path.glob("current_quotes/section=1/*.parquet")):
        deliveries.upsert_deliveries(
            read_input(spark, awkward, "option_csv_lines"), str(tmp_path)
        )
    first_week_df = merged(spark, tmp_path, "current_quotes").where(
        "quote_unixtime < 2000"
    )
    expected = f"SELECT * EXCLUDE action FROM ({sql.HISTORY_UPSERT})"
    assert_matches_sql(
        first_week_df.select("ticker", *deliveries.QUOTE_FIELDS), awkward, expected
    )


def test_chain_cleaning_records_rejection_reasons(spark, awkward, tmp_path):
    market.put_chain_cleaning(spark, awkward, str(tmp_path))
    reason_counts = Counter(
        row.reason
        for row in read_parquet_export(spark, tmp_path, "rejected_rows").collect()
    )
    assert reason_counts == {"no_strike": 2, "conflicting_rows": 4}


def test_approx_profile_is_close_to_exact_profile(spark, sample):
    approx_profile = (
        exploration.approx_option_profile(spark, sample).toPandas().set_index("ticker")
    )
    for ticker, quotes in (
        run_sql(sample, sql.FINITE_HISTORY).to_pandas().groupby("ticker")
    ):
        row = approx_profile.loc[ticker]
        contracts = quotes[["expire_date", "strike"]].dropna().drop_duplicates()
        assert row.n_quotes == len(quotes)
        assert row.n_expiries == pytest.approx(quotes.expire_date.nunique(), rel=0.04)
        assert row.n_contracts == pytest.approx(len(contracts), rel=0.04)
        for values, median in (
            (quotes.p_iv.dropna(), row.median_iv),
            (quotes.p_volume.dropna(), row.median_volume),
        ):
            assert (
                max((values < median).sum(), (values > median).sum())
                <= 0.51 * len(values) + 1
            )


@pytest.mark.parametrize(
    "job", [features.option_train_validation_split, features.option_stable_split]
)
def test_split_ratio_is_uniform_across_tickers_dates_and_ids(spark, sample, job):
    query = f"""
        SELECT quote_id, ticker, quote_date, ntile(10) OVER (ORDER BY quote_id) AS tenth
        FROM ({sql.FINITE_HISTORY}) WHERE dte < 60"""
    quotes = (
        run_sql(sample, query)
        .to_pandas()
        .merge(job(spark, sample).toPandas(), how="outer", validate="1:1")
    )
    assert quotes[["role", "ticker"]].notna().all(axis=None)
    for column in ("ticker", "quote_date", "tenth"):
        for _, roles in quotes.groupby(column).role:
            assert len(roles) < 100 or abs(
                (roles == "validation").mean() - 0.2
            ) < 2.5 / math.sqrt(len(roles))


def test_expiry_classifier_beats_majority_baseline_on_unseen_contracts(
    spark, sample, tmp_path
):
    predictions = outcomes.itm_expiry_classifier(
        spark, sample, str(tmp_path)
    ).toPandas()
    query = f"""
        WITH quotes AS ({sql.FINITE_HISTORY})
        SELECT quote_id, ticker, expire_date, strike, itm_exp AS label
        FROM quotes JOIN ({sql.ITM_AT_EXPIRY_LABELS}) USING (quote_id)
        SEMI JOIN (FROM quotes WHERE dte = 0) USING (ticker, expire_date, strike) WHERE dte > 0 AND dte < 60"""
    quotes = (
        run_sql(sample, query)
        .to_pandas()
        .merge(predictions, how="outer", validate="1:1")
    )
    validation = quotes[quotes.role == "validation"]
    assert (quotes.label == quotes.itm_exp).all()
    assert quotes.groupby(list(outcomes.CONTRACT_KEY)).role.nunique().max() == 1
    accuracy = (validation.predicted == validation.label).mean()
    assert accuracy >= validation.label.value_counts(normalize=True).max() + 0.08
    assert read_parquet_export(spark, tmp_path, "scores").where(
        "role = 'validation'"
    ).first().accuracy == pytest.approx(accuracy)
