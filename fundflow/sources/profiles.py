"""Typed, normalised user profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t"


def strip_blank(c: Column | str) -> Column:
    """Remove surrounding spaces and tabs; an empty result becomes null."""
    col = F.col(c) if isinstance(c, str) else c
    stripped = F.trim(col, F.lit(WHITESPACE))
    return F.when(stripped != F.lit(""), stripped)


def canonical_sign(c: Column | str) -> Column:
    """A star sign with white space stripped, first letter upper case, rest lower case."""
    s = strip_blank(c)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substr(s, F.lit(2))))


def clean_profiles(profile: DataFrame) -> DataFrame:
    """One row per profile with trimmed codes and a canonical star sign."""
    return profile.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        strip_blank("sex").alias("sex"),
        strip_blank("city").alias("city"),
        canonical_sign("constellation").alias("constellation"),
    )


def profile_group(profile: DataFrame, by: str) -> DataFrame:
    """``user_id`` and the grouping column ``by``; ``constellation`` is normalised, others as stored."""
    if by == "constellation":
        return profile.select("user_id", canonical_sign("constellation").alias("constellation"))
    return profile.select("user_id", by)
