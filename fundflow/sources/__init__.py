"""Readers for the ledger tables, raw CSV drop lines, profiles and rates."""

from fundflow.sources.ledger import (
    AMOUNT_COLUMNS,
    LEDGER_COLUMNS,
    LEDGER_HEADER,
    ledger_rows,
    tag_ledger_dates,
)
from fundflow.sources.tables import Tables

__all__ = [
    "AMOUNT_COLUMNS",
    "LEDGER_COLUMNS",
    "LEDGER_HEADER",
    "Tables",
    "ledger_rows",
    "tag_ledger_dates",
]
