"""Ledger reports: daily and monthly flow, active users, balances and top users."""

from fundflow.plans.reports import balances, flows

__all__ = ["balances", "flows"]
