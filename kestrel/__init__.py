"""kestrel: DataFrame operators for keyed sensor-event tables and streams.

The package turns raw sensor feeds (text lines, message-queue records, command
logs, typed device events) into typed readings, and runs the classic stream
analytics on them: rolling per-key aggregates, event-time windows with exact
watermarks and late-data handling, keyed alerts with timers, event-pattern
matching and latest-value sinks. Every operator is a function from DataFrame to
DataFrame built on Spark's public API, so Catalyst plans and distributes it.
"""

__all__ = ["session"]
