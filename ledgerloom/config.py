"""Business constants of the settlement reconciliation.

The values here are the accounting rules the jobs apply: which statement
descriptions make up an order, the ledger accounts each posting goes to,
memo texts and dimension defaults. They are kept together so that a
company can review them in one place. Company-specific lists (fee accounts,
brand routes, tax counterparties and country settings) are data, read from
their own tables.
"""

from __future__ import annotations

from dataclasses import dataclass

# Text of the settlement-id column on header lines repeated inside report files.
SETTLEMENT_HEADER_ID = "settlement-id"

# Statement descriptions that make up an order's grand total, in pivot order,
# with the output column each one feeds.
ORDER_COMPONENTS = (
    ("Principal", "principal"),
    ("Shipping", "shipping"),
    ("Tax", "tax"),
    ("ShippingTax", "shipping_tax"),
    ("GiftWrap", "gift_wrap"),
    ("GiftWrapTax", "gift_wrap_tax"),
    ("Goodwill", "goodwill"),
)
# Withheld sales tax that is an order component only where the marketplace
# collects tax as facilitator.
FACILITATOR_TAX_COMPONENT = ("MarketplaceFacilitatorTax-Principal", "mf_tax_principal")
FACILITATOR_TAX_COUNTRIES = ("US",)

PRINCIPAL = "Principal"
COMMISSION = "Commission"
FULFILLMENT_FEE = "FBAPerUnitFulfillmentFee"
CLAWBACK = "COMPENSATED_CLAWBACK"
REIMBURSEMENT = "REVERSAL_REIMBURSEMENT"
BRAND_FEE_DESCRIPTIONS = (COMMISSION, FULFILLMENT_FEE)
CLAWBACK_DESCRIPTIONS = (CLAWBACK, REIMBURSEMENT)

# Amount types whose sum is the first statement target (the payment journal's).
TARGET_1_AMOUNT_TYPES = ("ItemPrice", "Promotion")

# Ledger vocabulary.
LEDGER_PAYMENT = "Payment"
LEDGER_REFUND = "Customer Refund"
LEDGER_CREDIT_MEMO = "Credit Memo"
LEDGER_SALES_ORDER = "Sales Order"
LEDGER_TAX_ITEM = "AVATAX"
PRODUCT_ITEM_PREFIX = "PRD"
PAYMENT_HEADER_NAME = "Name"
PAYMENT_HEADER_TYPE = "Type"

# Defaults for missing dimensions.
CUSTOMER_NAME_MISSING = "CUSTOMER_NAME_MISSING"
CORPORATE = "Corporate"
MULTI_BRAND = "Multi-Brand"

# Seller SKU endings that mark a product variant and are never stripped.
PROTECTED_SKU_ENDINGS = ("N01", "-01", "-02", "-03", "-04", "-05")
# A raw SKU with this ending is never replaced by a substring match.
NO_SUBSTRING_MATCH_ENDING = "N01"

# Difference bands and red reasons.
BAND_MATCHED = "matched"
BAND_WHITE = "white"
BAND_RED = "red"
REASON_MISSING_PAYMENT = "Missing Payment"
REASON_BASE_PRICE_DELTA = "Base Price Delta"
REASON_REFUND_LESS = "Refund less than total amount"
REASON_MISSING_REFUND = "Missing Refund"
REASON_PREVIOUS_PERIOD = "Purchase in previous period's Marketplace Statement"
REASON_UNKNOWN = "Unknown Error: Check Delta"
REPORT_PENDING_RECEIPT = "RMA Missing Refund / Pending Receipt"
REPORT_MISSING_RMA = "Missing RMA"

# Ledger account ids of the postings.
ACCOUNT_SALE = "241"            # sales settled by the marketplace
ACCOUNT_REFUND = "117"          # refunds settled by the marketplace
ACCOUNT_SALES_TAX = "474"       # tax that the marketplace withheld
ACCOUNT_PLUG = "742"            # what a journal lacks to balance
ACCOUNT_FULFILLMENT = "512"     # fulfillment fees of brands
ACCOUNT_REVENUE = "54"          # clawbacks and reimbursements
ACCOUNT_CORRECTION = "599"      # differences found by the sum check

# Memo texts and journal dimensions.
PAYMENT_MEMO_PREFIX = "Record Marketplace Payment - "
BANK_DEPOSIT_MEMO_PREFIX = "Bank Deposit - "
WHITE_LEVY_MEMO = "White Delta Levy"
RED_LEVY_MEMO = "Red Delta Levy"
CORRECTION_MEMO = "Recon Sum-Check Levy"
PERIOD_LABEL_PREFIX = "Marketplace "
FEE_JOURNAL_SUFFIX = "\\JE2"
CHANNEL = "B2C : Mainstream Marketplace"
DEPARTMENT = "12"

JE1 = "JE1"
JE2 = "JE2"
BALANCED = "BALANCED"
UNBALANCED = "UNBALANCED"

MONEY = "decimal(18,2)"


@dataclass(frozen=True)
class ReconConfig:
    """Switches and tunables of one close.

    tolerance: largest absolute difference still written off as white.
    rematch_red: take both payment and refund for red orders (second match).
    correct_sum_check: post the overall sum-check difference as a levy.
    """

    tolerance: int = 20
    rematch_red: bool = False
    correct_sum_check: bool = False
