"""Scans of the source and target extracts, and the sinks of a run."""
