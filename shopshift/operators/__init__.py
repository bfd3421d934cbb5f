"""Reusable set-shaped steps: many-to-one lookups, deterministic ids and id maps, exact global positions, quarantine rows, bounded broadcasts and run statistics."""
