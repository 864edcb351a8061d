"""Ledger quality and consumption reports."""

from fundflow.plans.quality import checks

__all__ = ["checks"]
