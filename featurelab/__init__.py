"""Feature preparation, option analytics and model training as Spark jobs."""

__version__ = "0.1.0"
