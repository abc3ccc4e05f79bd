import math

import numpy as np
import pytest

from featurelab.plans.grey_images import saved_networks, sql
from tests import by_hand
from tests.helpers import run_sql


def _load_digits(data_dir, split, order="image_id"):
    query = f"""
        SELECT flatten(pixels) AS x, label FROM grey_images SEMI JOIN ({sql.VECTORS}) USING (image_id)
        WHERE dataset = 'digits' AND split = '{split}' ORDER BY {order}"""
    table = run_sql(data_dir, query)
    return np.array(table["x"].to_pylist()) / 255, table["label"].to_numpy()


def test_continued_training_matches_reference_gradient_descent(spark, sample):
    curves = (
        saved_networks.digit_continued_training(spark, sample)
        .toPandas()
        .sort_values("epoch")
    )
    train = _load_digits(sample, "train")
    test = _load_digits(sample, "test")
    for model in saved_networks.DIGIT_MODELS:
        expected = [
            (
                by_hand.loss_and_accuracy(layers, *train)[0],
                *by_hand.loss_and_accuracy(layers, *test),
            )
            for layers in by_hand.run_gradient_descent(
                by_hand.load_layers(sample, model), *train, rate=0.01, epochs=20
            )
        ]
        np.testing.assert_allclose(
            curves[curves.model == model].iloc[:, 2:], expected, rtol=1e-10
        )


@pytest.mark.parametrize(
    "settings",
    [{}, {"network": "digits_tanh", "rate": 0.3, "batch_size": 150, "epochs": 2}],
)
def test_minibatch_training_matches_reference_gradient_descent_in_md5_order(
    spark, sample, tmp_path, settings
):
    history_df = saved_networks.digit_minibatch_training(
        spark, sample, str(tmp_path), **settings
    )
    layers = by_hand.load_layers(sample, settings.get("network", "digits_relu"))
    batch_size = settings.get("batch_size", 2000)
    test = _load_digits(sample, "test")
    expected = []
    for epoch in range(1, settings.get("epochs", 20) + 1):
        x, y = _load_digits(sample, "train", order=f"md5('{epoch}:' || image_id)")
        for step, start in enumerate(range(0, len(y), batch_size), 1):
            batch = x[start : start + batch_size], y[start : start + batch_size]
            expected.append(
                [
                    epoch,
                    step,
                    len(batch[1]),
                    by_hand.loss_and_accuracy(layers, *batch)[0],
                    math.nan,
                ]
            )
            _, layers = by_hand.run_gradient_descent(
                layers, *batch, rate=settings.get("rate", 0.01), epochs=1
            )
        expected[-1][-1] = by_hand.loss_and_accuracy(layers, *test)[1]
    assert [dtype for _, dtype in history_df.dtypes] == [
        "int",
        "bigint",
        "int",
        "double",
        "double",
    ]
    np.testing.assert_allclose(
        history_df.toPandas().sort_values(["epoch", "step"]), expected, rtol=1e-10
    )
