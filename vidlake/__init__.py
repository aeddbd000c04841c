"""vidlake: Spark-native analytics for video-viewing events.

The package turns raw viewing events (topic records or landed files) into a
partitioned daily-metrics lake and answers the dashboard's questions over it,
in batch or with Structured Streaming.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst plans, prunes and pushes down the whole pipeline.
"""

__all__ = ["schemas"]
