"""Shop-to-shop data migration planned as Spark DataFrame jobs.

The package reads the raw extracts of a source shop (categories, products,
customers, addresses, orders, invoices, payments) next to what a target shop
already holds, and computes, fully distributed, what a migration run would do:
mapped target rows, validation findings, quarantine rows with reasons, matches
against existing target rows, an idempotent create / update / skip plan, id
maps, money reconciliation and run reports.

Layout:

* ``sources``    -- table readers, latest-version selection, sinks.
* ``functions``  -- column functions (text, money, contact data, enum maps),
                    row checks and declarative mapping specs.
* ``operators``  -- reusable set-shaped steps (lookups, deterministic ids,
                    global positions, quarantine rows, statistics).
* ``plans``      -- the per-entity migration jobs and run-level reports.
* ``streaming``  -- incremental runs over the order extract read as a stream.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
