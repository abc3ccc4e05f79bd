import numpy as np
import pytest

from featurelab.models.network import Network
from featurelab.models.store import ModelStore, load_networks
from featurelab.plans.saved_models import inventory, sql
from featurelab.sources.inputs import read_input
from featurelab.sources.tables import Table
from tests.helpers import assert_matches_sql, by_job


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (inventory.model_summary, sql.LAYER_SUMMARY),
        (inventory.model_store_roundtrip, sql.STORE_ROUNDTRIP),
    ],
    ids=by_job,
)
def test_job_matches_sql(spark, sample, job, expected):
    assert_matches_sql(job(spark, sample), sample, expected, tolerance=0)


def test_save_overwrites_model_only_when_committed(spark, tmp_path, monkeypatch):
    store = ModelStore(spark, str(tmp_path))
    name = "../odd name*"
    first, second, third = (
        Network.initialise((2, width, 1), "tanh") for width in (5, 3, 4)
    )
    store.save({name: first})
    store.save({name: second})
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_commit", lambda table, staged: None)
        store.save({name: third, "never finished": third})
    loaded = store.load([name])[name]
    assert (loaded.sizes, loaded.activations) == ((2, 3, 1), ("tanh", "linear"))
    np.testing.assert_array_equal(loaded.parameters, second.parameters)
    with pytest.raises(FileNotFoundError):
        store.load(["never finished"])


@pytest.mark.parametrize(
    ("lost", "message"),
    [
        ("layer = 1 AND unit = 5", "does not read the 5 values"),
        ("layer = 1 AND unit = 2", "units missing"),
        ("layer = 1", "not the next layer"),
        ("true", "No saved model"),
    ],
)
def test_load_networks_rejects_model_with_missing_weights(
    spark, awkward, lost, message
):
    with pytest.raises(ValueError, match=message):
        load_networks(
            read_input(spark, awkward, "model_weights").filter(f"NOT ({lost})"),
            ["poly_saved"],
        )
