"""Ingest jobs: validated typed ledger, exact de-duplication and cleaned profiles."""

from fundflow.plans.ingest import ledger

__all__ = ["ledger"]
