SELECT seq, ingest_ts, ingest_ts + INTERVAL 8 HOUR AS local_ts
FROM spend_events
