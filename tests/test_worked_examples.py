"""Test the jobs on hand-written edge cases against manually calculated expected values."""

import pytest
from featurelab.plans.options import deliveries, outcomes, requests
from featurelab.plans.options.exploration import expected_move_filter
from featurelab.plans.options.features import option_standard_features
from featurelab.plans.passengers import exploration, features
from featurelab.plans.saved_models.inventory import model_summary
from featurelab.plans.videos import frames
from tests.awkward_rows import EXPIRY, BASE_QUOTE, at
from tests.helpers import write_tables


def _collect_by_key(df, *key_cols):
    """Collect a DataFrame into a dict mapping each row's key to a tuple of its non-key values."""
    rows = df.select(*key_cols, *df.drop(*key_cols).columns).collect()
    return {
        row[0] if len(key_cols) == 1 else row[: len(key_cols)]: row[len(key_cols) :]
        for row in rows
    }


def test_profile_counts_nan_as_missing_and_empty_string_as_present(spark, awkward):
    profile = _collect_by_key(
        exploration.passenger_profile(spark, awkward), "split", "column_name"
    )
    assert profile["train", "age"] == (5, "double", 9, 8, 1)
    assert profile["test", "name"] == (3, "string", 3, 2, 1)
    assert profile["Spare/ü", "fare"] == (9, "double", 1, 0, 1)


def test_head_assigns_row_numbers_per_split_ordered_by_id(spark, awkward):
    positions = dict(
        exploration.passenger_head(spark, awkward)
        .select("passenger_id", "position")
        .collect()
    )
    assert positions == {n: n for n in range(1, 10)} | {20: 1, 21: 2, 22: 3, -3: 1}


def test_flag_values_are_ranked_by_count(spark, awkward):
    counts = _collect_by_key(
        exploration.passenger_flag_counts(spark, awkward), "flag", "value"
    )
    assert (counts["no_immediate_family", 1], counts["no_immediate_family", 0]) == (
        (5, 1),
        (4, 2),
    )
    assert [
        counts[flag, 1] for flag in ("lone_male", "lone_female", "second_class_child")
    ] == [(3, 2), (1, 2), (1, 2)]


def test_deck_f_cabins_are_parsed_differently_in_train_and_test_splits(spark, awkward):
    cabins = _collect_by_key(
        features.passenger_cabin_parsing(spark, awkward), "passenger_id"
    )
    assert cabins[2] == ("F", [171], 171, 171, 1)
    assert cabins[20] == ("F", [0, 171], 0, 85.5, 0)
    assert cabins[1] == ("C", [23, 25, 27], 23, 25, 1)
    assert (cabins[3], cabins[6]) == (
        ("F", [], 0, 0, 0),
        ("", [0, None, None], 0, 0, 0),
    )


def test_age_segment_boundaries_are_inclusive(spark, awkward):
    segments = _collect_by_key(
        features.passenger_age_segments(spark, awkward), "passenger_id"
    )
    assert (segments[1], segments[3]) == ((12, 1, 0, 1, 0, 0), (60, 0, 1, 0, 0, 0))
    assert (segments[2], segments[21]) == ((33, 0, 0, 0, 0, 0), (61, 0, 1, 0, 1, 0))
    assert segments[-3] == (None, 0, 0, 0, 0, 0)


def test_female_aged_twelve_has_both_child_and_woman_flags(spark, awkward):
    row = (
        features.passenger_feature_export(spark, awkward)
        .filter("passenger_id = 1")
        .first()
    )
    solo_flags = {"no_immediate_family", "lone_female"}
    age_flags = {"minor", "first_class_woman", "first_class_child"}
    assert {name for name in features.MODEL_FLAGS if row[name]} == {
        "oh_c",
        "cabin_ps",
    } | solo_flags | age_flags
    assert row.fare == pytest.approx(1 / 3)


def test_csv_audit_accounts_for_every_line(spark, awkward):
    audit = _collect_by_key(deliveries.option_csv_file_audit(spark, awkward), "file_id")
    assert audit == {
        1: (19, 2, 2, 3, 7, 5, 3),
        2: (2, 0, 0, 0, 0, 2, 1),
        3: (1, 0, 0, 0, 0, 1, 0),
        4: (1, 1, 0, 0, 0, 0, 0),
    }


def test_column_with_one_non_numeric_value_is_inferred_as_string(spark, awkward):
    fields = _collect_by_key(
        deliveries.option_csv_type_inference(spark, awkward).drop("position"),
        "column_name",
    )
    assert fields["expire_unix"] == ("bigint", 0, 15, 0, 0)
    assert fields["dte"] == ("double", 1, 1, 13, 0)
    assert fields["strike"] == ("string", 0, 1, 13, 1)


def test_standard_put_features_match_expected_values(spark, awkward):
    put_features = _collect_by_key(option_standard_features(spark, awkward), "quote_id")
    assert put_features[100] == pytest.approx((5, 3, 0, 37, 0.4 * 37 / 1.015))
    assert put_features[85] == (None, None, 0, 0, 0)


def test_expected_move_filter_excludes_underlying_price_at_threshold(spark, awkward):
    filtered_quotes = _collect_by_key(expected_move_filter(spark, awkward), "quote_id")
    assert set(filtered_quotes.values()) == {("AAA", 160, 150, 135)}
    assert set(filtered_quotes) == set(range(52, 101, 3)) - {85, 82, 64}


def test_last_price_of_one_cent_is_not_labeled_itm(spark, awkward):
    labels = dict(outcomes.itm_at_expiry_labels(spark, awkward).collect())
    assert labels[91] == 0
    assert {quote_id for quote_id, label in labels.items() if label} == {
        100,
        97,
        94,
        85,
        61,
        55,
    }


def test_expiry_dataset_uses_latest_non_null_values_on_expiry_date(spark, tmp_path):
    expiry_day = {"quote_date": EXPIRY, "dte": 0.0}
    overrides = [
        {},
        {"strike": 100.0},
        {"ticker": "BBB"},
        expiry_day | {"p_last": 9.0, "underlying_last": 151.0},
        expiry_day | {"p_last": 0.0, "underlying_last": None},
        expiry_day | {"p_last": 7.0, "underlying_last": 1.0, "quote_unixtime": None},
        expiry_day
        | {
            "underlying_last": 150.0,
            "quote_unixtime": 1001,
            "expire_date": None,
            "dte": 90.0,
        },
    ]
    data_dir = write_tables(
        tmp_path,
        option_history=[
            BASE_QUOTE | {"quote_id": n} | o for n, o in enumerate(overrides)
        ],
    )
    dataset = _collect_by_key(
        outcomes.option_expiry_dataset(spark, data_dir), "quote_id"
    )
    assert sorted(dataset) == list(range(6))
    assert [dataset[n][-3:] for n in range(3)] == [
        (150, 0, 15),
        (150, None, 0),
        (None, None, None),
    ]


def test_put_chain_lookup_returns_each_status(spark, awkward):
    results = _collect_by_key(requests.put_chain_lookup(spark, awkward), "request_id")
    request_id_by_status = {
        "ok": 1,
        "ambiguous": 4,
        "no_strike": 5,
        "no_chain": 7,
        "no_spot": 9,
        "bad_request": 11,
    }
    assert [
        results[request_id][2] for request_id in request_id_by_status.values()
    ] == list(request_id_by_status)
    assert results[2] == ("AAA", EXPIRY, "ok", at(0), 160, 7.9, 8.1, 8, 1204, 0.3125)
    assert (results[1][4], results[9][3:]) == (140, (None,) * 7)


def test_request_features_have_null_time_value_in_standard_mode(spark, awkward):
    df = (
        requests.put_request_features(spark, awkward)
        .filter("request_id = 2")
        .drop("request_id", "p_delta", "p_rho")
    )
    shared = (160, 30, 165, 7.9, 8.1, 0.3125, 1204, 5 / 160, 5)
    binomial = (0, 37, 0.4 * 37 / 1.015)
    assert _collect_by_key(df, "mode") == {
        "as_written": pytest.approx((*shared, 3, *binomial)),
        "standard": pytest.approx((*shared, None, *binomial)),
    }


def test_image_counts_differ_when_frame_count_is_multiple_of_sampling_interval(
    spark, awkward
):
    video_stats = _collect_by_key(frames.video_statistics(spark, awkward), "video_id")
    assert video_stats[1] == pytest.approx((6 / 29, 6 / 29.97, 4, 3))
    assert (video_stats[2], video_stats[3]) == ((None, 200, 34, 34), (None,) * 4)


def test_truncated_video_yields_fewer_frames_than_expected_from_header(spark, awkward):
    yields = _collect_by_key(frames.frame_yield_by_class(spark, awkward), "image_class")
    assert [yields[name] for name in ("boat", "in/out é", "Boat")] == [
        (2, 5, 3, 1),
        (1, 34, 3, 1),
        (1, 0, 0, 0),
    ]


def test_parameter_counts_include_biases(spark, awkward):
    layers = _collect_by_key(model_summary(spark, awkward), "model", "layer")
    assert [layers["spiral_start", n][:5] for n in (1, 2)] == [
        ("relu", 2, 7, 21, 45),
        ("linear", 7, 3, 24, 45),
    ]
