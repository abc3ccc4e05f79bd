"""Input table schemas, as ordered mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

# The 33 fields of the option vendor's files, in file order.
VENDOR_QUOTE: Schema = {
    "quote_unixtime": "bigint",
    "quote_readtime": "timestamp_ntz",
    "quote_date": "date",
    "quote_time_hours": "double",
    "underlying_last": "double",
    "expire_date": "date",
    "expire_unix": "bigint",
    "dte": "double",
    "c_delta": "double",
    "c_gamma": "double",
    "c_vega": "double",
    "c_theta": "double",
    "c_rho": "double",
    "c_iv": "double",
    "c_volume": "double",
    "c_last": "double",
    "c_size": "string",
    "c_bid": "double",
    "c_ask": "double",
    "strike": "double",
    "p_bid": "double",
    "p_ask": "double",
    "p_size": "string",
    "p_last": "double",
    "p_delta": "double",
    "p_gamma": "double",
    "p_vega": "double",
    "p_theta": "double",
    "p_rho": "double",
    "p_iv": "double",
    "p_volume": "double",
    "strike_distance": "double",
    "strike_distance_pct": "double",
}

# Weights of a dense neural network, one row per unit.
WEIGHTS: Schema = {
    "model": "string",
    "layer": "int",
    "unit": "int",
    "activation": "string",
    "bias": "float",
    "weights": "array<float>",
}

INPUTS: Mapping[str, Schema] = {
    "option_history": {"quote_id": "bigint", "ticker": "string", **VENDOR_QUOTE},
    "option_csv_lines": {
        "file_id": "bigint",
        "line_no": "bigint",
        "ticker": "string",
        "delivered_at": "timestamp_ntz",
        "line": "string",
    },
    "put_chains": {
        "ticker": "string",
        "expiry": "date",
        "fetched_at": "timestamp_ntz",
        "strike": "double",
        "last_price": "double",
        "bid": "double",
        "ask": "double",
        "volume": "string",
        "implied_volatility": "string",
    },
    "spot_prices": {
        "ticker": "string",
        "priced_at": "timestamp_ntz",
        "price": "double",
    },
    "price_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "ticker": "string",
        "exp_year": "int",
        "exp_month": "int",
        "exp_day": "int",
        "strike": "double",
    },
    "passengers": {
        "passenger_id": "bigint",
        "split": "string",
        "survived": "int",
        "pclass": "int",
        "name": "string",
        "sex": "string",
        "age": "double",
        "sibsp": "int",
        "parch": "int",
        "ticket": "string",
        "fare": "double",
        "cabin": "string",
        "embarked": "string",
    },
    "grey_images": {
        "image_id": "bigint",
        "dataset": "string",
        "split": "string",
        "pixels": "array<array<int>>",
        "label": "int",
    },
    "image_files": {
        "path": "string",
        "modified_at": "timestamp_ntz",
        "content": "binary",
    },
    "plane_points": {
        "point_id": "bigint",
        "dataset": "string",
        "split": "string",
        "x0": "float",
        "x1": "float",
        "label": "int",
    },
    "videos": {
        "video_id": "bigint",
        "url": "string",
        "title": "string",
        "image_class": "string",
        "frame_spacing": "int",
        "n_frames": "bigint",
        "fps": "double",
    },
    "video_frames": {"video_id": "bigint", "frame_no": "bigint", "content": "binary"},
    "model_weights": WEIGHTS,
    "premium_weights": WEIGHTS,
    "premium_extents": {
        "feature": "string",
        "role": "string",
        "position": "int",
        "minimum": "double",
        "maximum": "double",
    },
    "forest_nodes": {
        "tree": "bigint",
        "node": "bigint",
        "feature": "string",
        "threshold": "double",
        "left_node": "bigint",
        "right_node": "bigint",
        "p_survived": "double",
    },
    "forest_preparation": {
        "feature": "string",
        "median": "double",
        "minimum": "double",
        "maximum": "double",
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
