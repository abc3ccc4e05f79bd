"""Per-step training metrics. They grow with the data, so each producer writes them directly to shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from featurelab.runtime import scratch_folder
from featurelab.sources import storage

_SCHEMA = (
    "run string, epoch bigint, step bigint, n_rows double, loss double, n_right double"
)


def build_step_table(
    run_name: str, first_epoch: int, first_step: int, by_step: np.ndarray
) -> pa.Table:
    """Build a table of log rows from an array of summed scores indexed by epoch and step."""
    epoch, step = np.indices(by_step.shape[:2]).reshape(2, -1)
    key_columns = {
        "run": pa.repeat(run_name, len(step)),
        "epoch": first_epoch + epoch,
        "step": first_step + step,
    }
    return pa.table(
        key_columns | dict(zip(("n_rows", "loss", "n_right"), by_step.reshape(-1, 3).T))
    )


class StepLog:
    """A log of per-step metrics, stored in a new directory of Parquet files that tasks can append to."""

    def __init__(self, spark: SparkSession):
        self._folder = storage.qualify_path(spark, scratch_folder(spark, "steps"))
        storage.make_folder(spark, self._folder)

    def write(self, step_tables: Sequence[pa.Table], writer_id: int = 0) -> None:
        """Write one file atomically. It is named after the writer and first step, so retries are idempotent."""
        table = pa.concat_tables(step_tables)
        if table.num_rows:
            fs, path = storage.open_in_task(self._folder)
            temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
            pq.write_table(table, temp_path, filesystem=fs)
            fs.move(
                temp_path,
                f"{path}/steps-{writer_id}-{table['epoch'][0]}-{table['step'][0]}.parquet",
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return `run`, `epoch`, 1-based `step`, `n_rows` and the pre-update batch `loss` and `accuracy` per step."""
        count_exprs = "int(epoch) AS epoch", "step", "int(n_rows) AS n_rows"
        log_df = spark.read.schema(_SCHEMA).parquet(self._folder)
        return log_df.selectExpr(
            "run", *count_exprs, "loss / n_rows AS loss", "n_right / n_rows AS accuracy"
        )
