"""Approximate reports for very large ledgers: distinct users, balance
quantiles and the heaviest accounts, each with a stated error bound."""

from fundflow.plans.approximate import reports

__all__ = ["reports"]
