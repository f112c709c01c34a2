"""rillet: event-stream analytics as plain Spark DataFrame jobs.

The same functions run over batch tables and over Structured Streaming
DataFrames: log parsing and quarantine, keyed and running aggregates,
tumbling/sliding/session windows, late-data tagging, window and lookup joins,
event patterns, change-data-capture folding, user functions and idempotent
delivery to files, databases, key-value stores and topics.
"""

__version__ = "0.1.0"
