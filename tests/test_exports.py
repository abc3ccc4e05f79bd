import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, raise_error

from featurelab.runtime import create_local_df
from featurelab.sources.csv_files import read_csv
from featurelab.sources.exports import export, export_and_quarantine
from tests.helpers import damaged, read_parquet_export


def _rows(spark, *rows):
    return create_local_df(spark, rows, "key int, value string")


def test_rerun_replaces_and_archives_previous_export(spark, tmp_path):
    for row in ((1, "old"), (2, "new")):
        export(_rows(spark, row), f"{tmp_path}/report")
    (archive_path,) = (tmp_path / "_replaced").iterdir()
    assert read_parquet_export(spark, tmp_path, "report").collect() == [(2, "new")]
    assert spark.read.parquet(str(archive_path)).collect() == [(1, "old")]


def test_failed_run_preserves_previous_export(spark, tmp_path):
    export(_rows(spark, (1, "old")), f"{tmp_path}/report")
    with pytest.raises(Exception, match="stopped by the test"):
        export(
            spark.range(1).select(raise_error("stopped by the test").cast("int")),
            f"{tmp_path}/report",
        )
    assert read_parquet_export(spark, tmp_path, "report").collect() == [(1, "old")]


def test_export_refuses_to_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "report").mkdir()
    with pytest.raises(FileExistsError, match="not an earlier export"):
        export(_rows(spark), f"{tmp_path}/report")


def test_empty_partitioned_export_preserves_schema(spark, tmp_path):
    empty_df = export(_rows(spark), f"{tmp_path}/report", organise_by=["value"])
    assert (empty_df.dtypes, empty_df.count()) == (
        [("key", "int"), ("value", "string")],
        0,
    )


def test_partitioned_export_supports_partition_pruning(spark, tmp_path):
    export(
        _rows(spark, (1, "in/out"), (2, "boat")),
        f"{tmp_path}/report",
        organise_by=["value"],
    )
    df = read_parquet_export(spark, tmp_path, "report")
    with damaged(tmp_path.glob("report/value_folder=boat/*.parquet")):
        assert df.filter("value_folder != 'boat'").select("key", "value").collect() == [
            (1, "in/out")
        ]


@pytest.mark.parametrize("n_usable", [0, 1, 2])
def test_invalid_rows_are_quarantined(spark, tmp_path, n_usable):
    rows = [(0, "a"), (1, None)]
    paths = (f"{tmp_path}/good", f"{tmp_path}/bad")
    valid_df, invalid_df = export_and_quarantine(
        _rows(spark, *rows), col("key") < n_usable, *paths, ["value"]
    )
    assert (sorted(valid_df.collect()), sorted(invalid_df.collect())) == (
        rows[:n_usable],
        rows[n_usable:],
    )


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    values=st.lists(
        st.text("\",\\\r\n\t\0 #é😀a'", max_size=6), min_size=200, max_size=200
    )
)
def test_csv_round_trip_preserves_special_characters(spark, tmp_path_factory, values):
    rows = [(key, value, value[::-1]) for key, value in enumerate(values)]
    df = create_local_df(spark, rows, "key int, middle string, last string")
    actual = export(
        df, f"{tmp_path_factory.mktemp('csv')}/texts", file_format="csv"
    ).collect()
    assert sorted(actual) == [
        (key, middle or None, last or None) for key, middle, last in rows
    ]


def test_read_csv_infers_schema_or_validates_header(spark, tmp_path):
    (tmp_path / "quotes.csv").write_text("strike, size\n1.5, 3\n")
    assert read_csv(spark, str(tmp_path), skip_space=True).dtypes == [
        ("strike", "double"),
        ("size", "int"),
    ]
    with pytest.raises(Exception, match="header"):
        read_csv(
            spark, str(tmp_path), "size int, strike double", skip_space=True
        ).collect()
