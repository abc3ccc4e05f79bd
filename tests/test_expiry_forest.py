import pytest

from featurelab.plans.options import sql
from featurelab.plans.options.expiry_forest import OPEN_ROLE, itm_expiry_forest
from featurelab.plans.options.outcomes import CONTRACT_KEY
from tests.helpers import read_input_rows, run_sql, read_parquet_export, write_tables

QUOTES_WITH_OUTCOMES = f"""
WITH quotes AS ({sql.FINITE_HISTORY}),
outcomes AS (
  SELECT ticker, expire_date, strike, max(coalesce(p_last > 0.01, false))::INT AS label
  FROM quotes WHERE dte = 0 GROUP BY ALL)
SELECT quote_id, ticker, expire_date, strike, label FROM quotes LEFT JOIN outcomes USING (ticker, expire_date, strike)
WHERE dte > 0 AND dte < 60 AND expire_date IS NOT NULL AND strike IS NOT NULL
"""


@pytest.fixture(scope="module")
def output(spark, sample, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("expiry-forest")
    itm_expiry_forest(spark, sample, str(output_dir))
    return output_dir


def test_forest_beats_majority_baseline_on_unseen_contracts_and_scores_open_contracts(
    spark, sample, output
):
    predictions = read_parquet_export(spark, output, "predictions").toPandas()
    expected = run_sql(sample, QUOTES_WITH_OUTCOMES).to_pandas()
    quotes = expected.merge(predictions, validate="1:1")
    assert len(quotes) == len(expected) == len(predictions)
    assert (quotes.label.fillna(-1) == quotes.itm_exp.fillna(-1)).all()
    assert (
        quotes.label.isna().any()
        and (quotes.label.isna() == (quotes.role == OPEN_ROLE)).all()
    )
    assert quotes.groupby(list(CONTRACT_KEY)).role.nunique().max() == 1
    assert quotes.probability.between(0, 1).all()
    validation = quotes[quotes.role == "validation"]
    accuracy = (validation.predicted == validation.label).mean()
    assert accuracy >= validation.label.value_counts(normalize=True).max() + 0.08
    assert read_parquet_export(spark, output, "scores").where(
        "role = 'validation'"
    ).first().accuracy == pytest.approx(accuracy)


def test_saved_model_reproduces_score_for_single_quote_with_null_feature(
    spark, sample, output, tmp_path
):
    probabilities = dict(
        read_parquet_export(spark, output, "predictions")
        .select("quote_id", "probability")
        .collect()
    )
    scored_quotes = (
        row
        for row in read_input_rows(sample, "option_history")
        if row["quote_id"] in probabilities
    )
    quote = next(row for row in scored_quotes if row["p_iv"] is None)
    result = itm_expiry_forest(
        spark,
        write_tables(tmp_path, option_history=[quote]),
        model_dir=f"{output}/model",
    )
    assert [(row.role, row.probability) for row in result.collect()] == [
        (OPEN_ROLE, pytest.approx(probabilities[quote["quote_id"]]))
    ]


def test_empty_history_returns_no_predictions(spark, tmp_path):
    assert (
        itm_expiry_forest(spark, write_tables(tmp_path, option_history=[])).collect()
        == []
    )
