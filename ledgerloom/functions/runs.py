"""Run context read from file paths.

A run is one (period, country). Settlement reports sit in
``.../Marketplace MM - YYYY/<country>/<settlement>.txt`` and ledger exports in
``.../Marketplace MM - YYYY/<export>.csv``; the folder names are the only
place the period and country are recorded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.config import PERIOD_LABEL_PREFIX

_PERIOD_FOLDER = r"Marketplace (\d{2} - \d{4})"
_COUNTRY_FOLDER = _PERIOD_FOLDER + r"/([^/]+)/"


def period_of(path: Column) -> Column:
    """'MM.YYYY' from the 'Marketplace MM - YYYY' folder, null when absent."""
    month = F.regexp_extract(path, _PERIOD_FOLDER, 1)
    return F.when(month != "", F.replace(month, F.lit(" - "), F.lit(".")))


def country_of(path: Column) -> Column:
    """The folder just below the period folder, null when absent."""
    country = F.regexp_extract(path, _COUNTRY_FOLDER, 2)
    return F.when(country != "", country)


def period_label(period: Column, country: Column) -> Column:
    """Label used in memos and as journal external id: 'Marketplace 04.2026US'."""
    return F.concat(F.lit(PERIOD_LABEL_PREFIX), period, country)


def period_start(period: Column) -> Column:
    """First day of a 'MM.YYYY' period as a date."""
    return F.try_to_date(F.concat(F.lit("01."), period), "dd.MM.yyyy")


def period_ordinal(period: Column) -> Column:
    """Months since year 0, so that periods compare as dates."""
    return (F.substring(period, 4, 4).cast("int") * 12
            + F.substring(period, 1, 2).cast("int"))
