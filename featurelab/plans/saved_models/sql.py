"""DuckDB SQL equivalents of the saved model jobs, run against the `model_weights` view."""

LAYER_SUMMARY = """
SELECT model, layer, any_value(activation) AS activation, any_value(len(weights))::INT AS n_inputs,
       count(*)::INT AS n_units, sum(len(weights) + 1)::BIGINT AS n_parameters,
       (sum(n_parameters) OVER (PARTITION BY model))::BIGINT AS model_parameters,
       min(list_min(weights))::DOUBLE AS min_weight, max(list_max(weights))::DOUBLE AS max_weight,
       min(bias)::DOUBLE AS min_bias, max(bias)::DOUBLE AS max_bias
FROM model_weights GROUP BY model, layer"""

STORE_ROUNDTRIP = "SELECT * FROM model_weights"


def forward(query: str, n_layers: int) -> str:
    """Build SQL that runs a forward pass on the vector `x` of each distinct row of `query`, using the row's `model`."""
    for layer in range(1, n_layers + 1):
        query = f"""
SELECT * EXCLUDE (unit, activation, z),
       list(CASE activation WHEN 'relu' THEN greatest(z, 0) WHEN 'tanh' THEN tanh(z)
                 WHEN 'sigmoid' THEN 1 / (1 + exp(-z)) ELSE z END ORDER BY unit) AS x
FROM (SELECT given.* EXCLUDE x, unit, activation, bias + list_dot_product(weights::DOUBLE[], x) AS z
      FROM ({query}) given JOIN model_weights USING (model) WHERE layer = {layer})
GROUP BY ALL"""
    return query
