"""clickwatch: bot-traffic detection for ad display and click events on Apache Spark.

The library is a set of functions from DataFrame to DataFrame. The same detector
functions serve batch jobs over an event dump and Structured Streaming jobs over
broker topics; the streaming package adds watermarks, state and sinks around them.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
