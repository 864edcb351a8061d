"""Daily series and feature frames: totals with lags, rate calendars, per-user
series, the future frame of a forecast and the row-level model frame."""

from fundflow.plans.series import daily, frames

__all__ = ["daily", "frames"]
