"""A Spark lakehouse for late, duplicate and out-of-order ride events."""

__version__ = "0.1.0"
