import pytest

from featurelab import cli
from featurelab.plans.options import sql
from tests.helpers import assert_matches_sql, read_parquet_export


def _parse_args(*args):
    return cli.build_parser().parse_args([str(arg) for arg in args])


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.find_jobs())


def test_result_is_written_under_job_name(spark, awkward, tmp_path):
    cli.run_job(
        spark,
        _parse_args(
            "put_fair_prices", "--input", awkward, "--output", tmp_path, "--rate", 0
        ),
    )
    assert (
        read_parquet_export(spark, tmp_path, "put_fair_prices")
        .filter("quote_id = 100")
        .first()
        .price_standard
        > 8.4
    )


def test_job_that_writes_tables_receives_output_path(spark, awkward, tmp_path):
    cli.run_job(
        spark,
        _parse_args("put_chain_cleaning", "--input", awkward, "--output", tmp_path),
    )
    assert_matches_sql(
        read_parquet_export(spark, tmp_path, "chains"), awkward, sql.CHAIN_CLEANING
    )
