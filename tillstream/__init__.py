"""Payment message analytics on Spark: decode, total, rank, window, publish, in batch and as streams."""

__version__ = "0.1.0"
