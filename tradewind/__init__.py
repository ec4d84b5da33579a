"""tradewind: market trade feed analytics on Spark.

Composable DataFrame operators that admit raw feed frames, key and encode them
as topic records, decode records into typed trades and compute windowed
per-symbol metrics, in batch and as Structured Streaming queries, plus the
jobs that store, audit and reconcile those metrics.
"""

__version__ = "0.1.0"
