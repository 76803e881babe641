"""Merge source responses into the target tables and update the quarantine queue, archive, ledger, summary and alerts.

Deliveries are grouped into cycles, such as days or schedule windows. Within a cycle, parent tables load before
their children, and each table's deliveries load in arrival order. Regardless of the number of cycles, each payload
is validated once and each affected partition is rewritten once.

`job` orchestrates the steps, `records` writes the ledger records, `parking` handles the quarantine queue, and
`failures` handles tables that cannot be loaded.
"""

from feedweir.plans.load.job import load_deliveries

__all__ = ["load_deliveries"]
