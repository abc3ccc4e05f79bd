"""DuckDB SQL equivalents of the point jobs, run against views named after the input tables."""

from featurelab.plans.saved_models.sql import forward

_POLY_CTE = """
poly AS (
    SELECT * REPLACE (x0::DOUBLE AS x0, x1::DOUBLE AS x1), isfinite(x0) AND isfinite(x1) AS placed
    FROM plane_points WHERE dataset = 'poly'
)"""
_LABEL_RULE_EXPR = "-1 + x0 + 2 * x1 + x0 * x1 - 3 * x0 * x0 + x1 * x1"


def _prediction_sql(points_table: str) -> str:
    return f"""
SELECT *, if(x[2] > x[1], 1, 0) AS predicted
FROM ({forward(f"SELECT *, 'poly_saved' AS model, [x0, x1] AS x FROM {points_table}", 2)})"""


RULE_LABELS = f"""
WITH {_POLY_CTE}
SELECT point_id, if(placed, {_LABEL_RULE_EXPR}, NULL) AS f, (f > 0)::INT AS rule_label, rule_label = label AS agrees FROM poly"""

BINARY_METRICS = f"""
WITH {_POLY_CTE}, labelled AS (FROM poly WHERE placed AND label IN (0, 1))
SELECT split, count(*) FILTER (label = 1 AND predicted = 1) AS tp, count(*) FILTER (label = 0 AND predicted = 1) AS fp,
       count(*) FILTER (label = 1 AND predicted = 0) AS fn, count(*) FILTER (label = 0 AND predicted = 0) AS tn,
       (tp + tn) / count(*) AS accuracy, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM ({_prediction_sql("labelled")}) GROUP BY split"""

SAVED_DECISION_GRID = f"""
WITH {_POLY_CTE},
extents AS (
    SELECT min(x0) - 0.1 AS low0, ceil((max(x0) + 0.1 - low0) / 0.02)::INT AS n0,
           min(x1) - 0.1 AS low1, ceil((max(x1) + 0.1 - low1) / 0.02)::INT AS n1
    FROM poly WHERE placed AND split = 'train'
),
grid AS (
    SELECT (n // n1)::INT AS i, (n % n1)::INT AS j, low0 + 0.02::DOUBLE * i AS x0, low1 + 0.02::DOUBLE * j AS x1
    FROM (SELECT *, unnest(range(n0 * n1)) AS n FROM extents)
)
SELECT i, j, x0, x1, predicted, if({_LABEL_RULE_EXPR} > 0, 1, 0) AS rule_label FROM ({_prediction_sql("grid")})"""

ORDERED_BATCHES = """
SELECT batch_no, list(point_id ORDER BY point_id) AS point_ids, list(label ORDER BY point_id) AS labels,
       count(DISTINCT label)::INT AS n_classes
FROM (SELECT *, (row_number() OVER (ORDER BY point_id) - 1) // 20 AS batch_no
      FROM plane_points WHERE dataset = 'spiral' AND isfinite(x0) AND isfinite(x1) AND label IN (0, 1, 2))
GROUP BY batch_no"""
