"""Jobs over the raw CSV drop lines: flow and activity read positionally, typed
ingest with quarantine, late arrivals and as-of restatements."""

from fundflow.plans.drops import lines

__all__ = ["lines"]
