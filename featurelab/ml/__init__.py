"""Custom `pyspark.ml` pipeline stages that can be combined, saved and loaded with built-in MLlib stages."""
