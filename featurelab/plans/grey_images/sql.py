"""DuckDB SQL equivalents of the greyscale image jobs, run against views named after the input tables."""

from featurelab.plans.saved_models.sql import forward

_VALIDATED_CTE = """
checked AS (
    SELECT *, CASE WHEN pixels IS NULL THEN 'no_pixels'
                   WHEN len(pixels) <> 28 OR len(list_filter(pixels, lambda r: len(r) = 28)) <> 28 THEN 'bad_shape'
                   WHEN len(list_filter(flatten(pixels), lambda p: p BETWEEN 0 AND 255)) <> 784 THEN 'bad_value'
                   WHEN label BETWEEN 0 AND 9 THEN 'ok' ELSE 'bad_label' END AS status
    FROM grey_images
)"""

SCAN = f"""
WITH {_VALIDATED_CTE}
SELECT dataset, split, status, count(*) AS n_images, min(image_id) AS first_image_id FROM checked GROUP BY ALL"""

VECTORS = f"""
WITH {_VALIDATED_CTE}
SELECT image_id, dataset, split, label, list_transform(flatten(pixels), lambda p: (p / 255)::FLOAT) AS features,
       list_transform(range(width), lambda n: if(n = label, 1, 0)) AS label_hot
FROM (SELECT *, max(label) OVER (PARTITION BY dataset) + 1 AS width FROM checked WHERE status = 'ok')"""

CLOTHING_HOLDOUT = f"""
WITH {_VALIDATED_CTE}
SELECT image_id,
       if(row_number() OVER (ORDER BY image_id) <= least(5000, count(*) OVER () // 12), 'valid', 'train') AS role,
       label,
       ['T-shirt/top', 'Trouser', 'Pullover', 'Dress', 'Coat', 'Sandal', 'Shirt', 'Sneaker', 'Bag', 'Ankle Boot']
           [label + 1] AS class_name
FROM checked WHERE dataset = 'clothing' AND split = 'train' AND status = 'ok'"""

_MODELS = "unnest(['digits_sigmoid', 'digits_tanh', 'digits_relu']) AS model"
_DIGITS = f"""
SELECT image_id, split, label, {_MODELS}, list_transform(flatten(pixels), lambda p: p / 255) AS x
FROM checked WHERE dataset = 'digits' AND status IN ('ok', 'bad_label')"""

_SCORED_CTE = f"""{_VALIDATED_CTE},
scored AS (
    SELECT *, list_max(x) AS peak, list_position(x, peak) - 1 AS predicted,
           list_sum(list_transform(x, lambda z: exp(z - peak))) AS total
    FROM ({forward(_DIGITS, 3)})
)"""

SAVED_PREDICTIONS = f"""
WITH {_SCORED_CTE}
SELECT image_id, model, predicted, list_transform(x, lambda z: exp(z - peak) / total) AS probabilities FROM scored"""

SAVED_MODEL_COMPARISON = f"""
WITH {_SCORED_CTE}
SELECT model, split, count(*) AS n_images, count(*) FILTER (predicted = label) AS n_correct,
       n_correct / n_images AS accuracy, 1 - accuracy AS error_rate, avg(ln(total) + peak - x[label + 1]) AS loss,
       (row_number() OVER (PARTITION BY split ORDER BY n_correct DESC, model))::INT AS rank
FROM scored WHERE label BETWEEN 0 AND 9 GROUP BY model, split"""

CONFUSION_MATRIX = f"""
WITH {_SCORED_CTE}
SELECT model, label, predicted, count(image_id) AS n_images
FROM (SELECT {_MODELS}, (n // 10)::INT AS label, (n % 10)::INT AS predicted FROM range(100) cells(n))
LEFT JOIN (FROM scored WHERE split = 'test') USING (model, label, predicted)
GROUP BY ALL"""
