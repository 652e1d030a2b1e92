"""Structured Streaming jobs that update reports and alerts from live feeds.

Every ``start_*`` function takes streaming DataFrames and a ``StreamSink`` and returns the running
query. Till and terminal data can arrive weeks late, so no job sets a watermark: a late row updates
the result for its event date. Results are independent of batching, arrival order and restarts.
"""
