"""Data quality audits and profiles that validate inputs and detect data loss during a load."""
