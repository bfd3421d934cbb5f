"""Per-entity migration jobs and run-level reports."""
