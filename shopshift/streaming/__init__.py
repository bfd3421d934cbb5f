"""Incremental runs over the order extract read as a stream."""
