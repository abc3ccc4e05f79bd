import pickle

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from featurelab.functions.draws import extend_random_bits, random_bits


def _rows(spark, key_expr="(id - 90) * 1000000007"):
    columns = (
        "array(sin(id), cos(id)) AS features",
        "int(id % 2) AS label",
        "int(id % 5 % 3) AS part",
    )
    return spark.range(203, numPartitions=3).selectExpr(f"{key_expr} AS key", *columns)


def test_numpy_random_bits_match_spark(spark):
    keys = [0, 1, -1, 2**63 - 1, -(2**63), 123_456_789_012]
    df = spark.range(1).select(explode(lit(keys).cast("array<bigint>")).alias("key"))
    prefix_bits, expected = zip(
        *df.select(random_bits(7, lit(3)), random_bits(7, lit(3), "key")).collect()
    )
    assert extend_random_bits(prefix_bits[0], np.array(keys)).tolist() == list(expected)
