"""Structured Streaming jobs that incrementally update tables from the feeds.

Each job processes all available files and returns its table. When restarted on the same warehouse,
it processes only new files. Pass a trigger ``interval`` such as ``"1 minute"`` to keep it running.

Rows can arrive many days late and timestamps can be off by decades, but no row may be dropped. The jobs
therefore use no watermarks, and their results are independent of arrival order and batch boundaries.
"""
