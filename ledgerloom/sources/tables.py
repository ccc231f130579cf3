"""Readers for the delivered input tables.

The reconciliation consumes nine tables, each stored as Parquet under one
folder as ``<name>.parquet`` (a file or a directory of part files):

* ``settlement_lines`` - one row per line of a marketplace settlement report,
  all text as delivered, with ``source_file`` and ``line_no``;
* ``ledger_order_lines`` and ``ledger_payment_lines`` - the ledger's order
  and payment exports, line by line;
* ``product_catalog`` and ``customer_codes`` - dimensions;
* ``fee_accounts``, ``brand_routes``, ``tax_counterparties`` and
  ``run_countries`` - company configuration.

Every reader selects only the columns the jobs use, so Parquet column
pruning keeps scans narrow.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

SETTLEMENT_COLUMNS = (
    "source_file", "line_no", "settlement_id", "total_amount", "currency",
    "transaction_type", "order_id", "amount_type", "amount_description",
    "amount", "posted_date", "sku",
)
LEDGER_ORDER_COLUMNS = (
    "source_file", "line_no", "txn_internal_id", "document_number", "tran_date",
    "order_id", "name", "type", "item", "quantity", "amount",
)
LEDGER_PAYMENT_COLUMNS = (
    "source_file", "line_no", "name", "memo", "type", "amount",
    "account_internal_id", "date",
)
CATALOG_COLUMNS = ("sku", "asin", "product", "brand", "product_type",
                   "product_internal_id", "item_code")
CUSTOMER_CODE_COLUMNS = ("customer_code", "customer_internal_id", "customer_name")
FEE_ACCOUNT_COLUMNS = ("amount_description", "account_name", "account_id")
BRAND_ROUTE_COLUMNS = ("brand", "account_id")
TAX_COUNTERPARTY_COLUMNS = ("name",)
RUN_COUNTRY_COLUMNS = ("country", "country_name", "region_label", "recon_variant",
                       "levy_account_id")

TABLE_COLUMNS = {
    "settlement_lines": SETTLEMENT_COLUMNS,
    "ledger_order_lines": LEDGER_ORDER_COLUMNS,
    "ledger_payment_lines": LEDGER_PAYMENT_COLUMNS,
    "product_catalog": CATALOG_COLUMNS,
    "customer_codes": CUSTOMER_CODE_COLUMNS,
    "fee_accounts": FEE_ACCOUNT_COLUMNS,
    "brand_routes": BRAND_ROUTE_COLUMNS,
    "tax_counterparties": TAX_COUNTERPARTY_COLUMNS,
    "run_countries": RUN_COUNTRY_COLUMNS,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table with its documented columns."""
    path = os.path.join(folder, f"{name}.parquet")
    return spark.read.parquet(path).select(*TABLE_COLUMNS[name])


@dataclass
class InputTables:
    """The nine input tables of a close, read lazily and at most once."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict, repr=False)

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def override(self, name: str, df: DataFrame) -> "InputTables":
        """Use ``df`` in place of the stored table (e.g. a new delivery)."""
        self._cache[name] = df.select(*TABLE_COLUMNS[name])
        return self

    @property
    def settlement_lines(self) -> DataFrame:
        return self._get("settlement_lines")

    @property
    def ledger_order_lines(self) -> DataFrame:
        return self._get("ledger_order_lines")

    @property
    def ledger_payment_lines(self) -> DataFrame:
        return self._get("ledger_payment_lines")

    @property
    def product_catalog(self) -> DataFrame:
        return self._get("product_catalog")

    @property
    def customer_codes(self) -> DataFrame:
        return self._get("customer_codes")

    @property
    def fee_accounts(self) -> DataFrame:
        return self._get("fee_accounts")

    @property
    def brand_routes(self) -> DataFrame:
        return self._get("brand_routes")

    @property
    def tax_counterparties(self) -> DataFrame:
        return self._get("tax_counterparties")

    @property
    def run_countries(self) -> DataFrame:
        return self._get("run_countries")
