"""Column helpers for journal lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.config import MONEY


def zero() -> Column:
    """Money zero."""
    return F.lit(0).cast(MONEY)


def signed_to_dr_cr(amount: Column) -> tuple[Column, Column]:
    """(dr, cr) of a signed amount rounded half up to cents: a negative
    amount is a debit, anything else a credit, both as absolute values."""
    a = F.round(amount, 2).cast(MONEY)
    dr = F.when(a < 0, F.abs(a)).otherwise(zero()).cast(MONEY)
    cr = F.when(a < 0, zero()).otherwise(a).cast(MONEY)
    return dr, cr
