"""A ball-by-ball cricket warehouse on Spark: a JSON landing zone, raw and clean layers, a star schema and reports."""

__version__ = "0.1.0"
