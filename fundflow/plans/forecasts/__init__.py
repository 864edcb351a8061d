"""Forecasts of daily purchases and redemptions: least-squares models on lags
and rates with recursive multi-step prediction, weekday means, regression
forests on per-user-day rows, and backtests against known actuals."""

from fundflow.plans.forecasts import forest, linear, users, weekday

__all__ = ["forest", "linear", "users", "weekday"]
