"""Generate and validate account names from staff rosters."""
