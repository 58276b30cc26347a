"""Structured Streaming versions of the incremental jobs (reserves, hourly activity, removal alerts, raw ingest)."""
