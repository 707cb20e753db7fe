"""The sensor warehouse: file ingestion, staging, normalisation, views, alerts, snapshots and maintenance."""
