"""Structured Streaming jobs over arriving CSV drop lines."""

from fundflow.streaming import drops

__all__ = ["drops"]
