"""Idempotent writers: text files, JDBC append/upsert/merge, key-value hashes, topics."""
