"""Schemas and load rules of the twelve raw billing tables.

Every table is declared once here: its columns with Spark types, which columns
must be present, the uniqueness keys the loader enforces, the value sets of
categorical columns, the numeric checks, and the references to parent tables.
The loader, the quality checks and the CSV/text ingest all read these specs, so
a rule lives in exactly one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
SHORT = T.ShortType()
STR = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()
TS = T.TimestampType()
DEC10 = T.DecimalType(10, 2)
DEC12 = T.DecimalType(12, 2)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool


@dataclass(frozen=True)
class TableSpec:
    """Declarative description of one raw table and the rules its rows must pass."""

    name: str
    columns: tuple[Column, ...]
    # Each key is a tuple of columns whose value must be unique; the first key
    # is the primary key.
    keys: tuple[tuple[str, ...], ...]
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    positive: tuple[str, ...] = ()
    non_negative: tuple[str, ...] = ()
    # (column, lowest allowed, highest allowed)
    ranges: tuple[tuple[str, int, int], ...] = ()
    # (later column, earlier column, strict): the later value must come after
    # the earlier one (strict) or not before it.
    ordered: tuple[tuple[str, str, bool], ...] = ()
    # (column, parent table, parent key column)
    references: tuple[tuple[str, str, str], ...] = ()
    # Columns whose absence is rejected even though the schema allows NULL.
    also_required: tuple[str, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def primary_key(self) -> str:
        return self.keys[0][0]

    @property
    def required_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.required] + list(self.also_required)


def _cols(*spec: tuple[str, T.DataType, bool]) -> tuple[Column, ...]:
    return tuple(Column(n, t, r) for n, t, r in spec)


# Allowed values of the categorical columns, exact text.
SEGMENTS = ("smb", "mid_market", "enterprise")
PRODUCT_TYPES = ("core", "add_on", "professional_services")
PLAN_INTERVALS = ("monthly", "annual", "one_time")
SUBSCRIPTION_INTERVALS = ("monthly", "annual")
SUBSCRIPTION_STATUSES = ("active", "canceled", "past_due", "paused", "trialing")
INVOICE_STATUSES = ("draft", "open", "paid", "void", "uncollectible")
PAYMENT_STATUSES = ("succeeded", "failed", "pending", "refunded")
PAYMENT_METHODS = ("card", "ach", "wire", "check", "other")
REFUND_STATUSES = ("pending", "succeeded", "failed")
DISCOUNT_TYPES = ("percentage", "fixed_amount")
DISCOUNT_DURATIONS = ("once", "repeating", "forever")
TICKET_CATEGORIES = ("billing", "technical", "feature_request", "onboarding", "account")
TICKET_PRIORITIES = ("low", "medium", "high", "critical")
TICKET_STATUSES = ("open", "in_progress", "resolved", "closed")

USAGE_COUNTS = (
    "active_users",
    "sessions_count",
    "features_used_count",
    "api_calls",
    "data_exported_mb",
    "report_views",
)
INVOICE_AMOUNTS = (
    "subtotal_cents",
    "discount_amount_cents",
    "tax_cents",
    "total_cents",
    "amount_paid_cents",
    "amount_due_cents",
)

PRODUCTS = TableSpec(
    name="products",
    columns=_cols(
        ("product_id", LONG, True),
        ("product_name", STR, True),
        ("product_type", STR, True),
        ("description", STR, False),
        ("is_active", BOOL, True),
        ("created_at", TS, True),
    ),
    keys=(("product_id",),),
    domains={"product_type": PRODUCT_TYPES},
)

PLANS = TableSpec(
    name="plans",
    columns=_cols(
        ("plan_id", LONG, True),
        ("product_id", LONG, True),
        ("plan_name", STR, True),
        ("billing_interval", STR, True),
        ("price_cents", LONG, True),
        ("max_seats", INT, False),
        ("is_active", BOOL, True),
        ("created_at", TS, True),
    ),
    keys=(("plan_id",),),
    domains={"billing_interval": PLAN_INTERVALS},
    non_negative=("price_cents",),
    references=(("product_id", "products", "product_id"),),
)

CUSTOMERS = TableSpec(
    name="customers",
    columns=_cols(
        ("customer_id", LONG, True),
        ("company_name", STR, True),
        ("industry", STR, False),
        ("segment", STR, True),
        ("employee_count", INT, False),
        ("country", STR, False),
        ("city", STR, False),
        ("signup_date", DATE, True),
        ("acquired_channel", STR, False),
        ("account_owner", STR, False),
        ("is_deleted", BOOL, True),
        ("created_at", TS, True),
        ("updated_at", TS, True),
    ),
    keys=(("customer_id",),),
    domains={"segment": SEGMENTS},
    positive=("employee_count",),
)

DISCOUNTS = TableSpec(
    name="discounts",
    columns=_cols(
        ("discount_id", LONG, True),
        ("customer_id", LONG, True),
        ("coupon_code", STR, False),
        ("discount_type", STR, True),
        ("discount_value", DEC10, True),
        ("duration", STR, True),
        ("duration_months", INT, False),
        ("valid_from", DATE, False),
        ("valid_until", DATE, False),
        ("created_at", TS, True),
    ),
    keys=(("discount_id",),),
    domains={"discount_type": DISCOUNT_TYPES, "duration": DISCOUNT_DURATIONS},
    positive=("discount_value",),
    references=(("customer_id", "customers", "customer_id"),),
)

SUBSCRIPTIONS = TableSpec(
    name="subscriptions",
    columns=_cols(
        ("subscription_id", LONG, True),
        ("customer_id", LONG, True),
        ("product_id", LONG, True),
        ("plan_id", LONG, True),
        ("status", STR, True),
        ("billing_interval", STR, True),
        ("started_at", DATE, True),
        ("canceled_at", DATE, False),
        ("trial_ends_at", DATE, False),
        ("seats", INT, True),
        ("mrr_cents", LONG, True),
        ("discount_id", LONG, False),
        ("created_at", TS, True),
        ("updated_at", TS, True),
    ),
    keys=(("subscription_id",),),
    domains={"status": SUBSCRIPTION_STATUSES, "billing_interval": SUBSCRIPTION_INTERVALS},
    positive=("seats",),
    non_negative=("mrr_cents",),
    ordered=(("canceled_at", "started_at", True),),
    references=(
        ("customer_id", "customers", "customer_id"),
        ("product_id", "products", "product_id"),
        ("plan_id", "plans", "plan_id"),
        ("discount_id", "discounts", "discount_id"),
    ),
)

SUBSCRIPTION_ITEMS = TableSpec(
    name="subscription_items",
    columns=_cols(
        ("item_id", LONG, True),
        ("subscription_id", LONG, True),
        ("plan_id", LONG, True),
        ("quantity", INT, True),
        ("unit_price_cents", LONG, True),
        ("total_price_cents", LONG, True),
        ("started_at", DATE, True),
        ("ended_at", DATE, False),
        ("created_at", TS, True),
    ),
    keys=(("item_id",),),
    positive=("quantity",),
    non_negative=("unit_price_cents", "total_price_cents"),
    references=(
        ("subscription_id", "subscriptions", "subscription_id"),
        ("plan_id", "plans", "plan_id"),
    ),
)

INVOICES = TableSpec(
    name="invoices",
    columns=_cols(
        ("invoice_id", LONG, True),
        ("customer_id", LONG, True),
        ("subscription_id", LONG, True),
        ("invoice_number", STR, True),
        ("status", STR, True),
        ("billing_period_start", DATE, True),
        ("billing_period_end", DATE, True),
        ("subtotal_cents", LONG, True),
        ("discount_amount_cents", LONG, True),
        ("tax_cents", LONG, True),
        ("total_cents", LONG, True),
        ("amount_paid_cents", LONG, True),
        ("amount_due_cents", LONG, True),
        ("issued_at", TS, True),
        ("due_at", TS, False),
        ("paid_at", TS, False),
        ("created_at", TS, True),
    ),
    keys=(("invoice_id",), ("invoice_number",)),
    domains={"status": INVOICE_STATUSES},
    positive=("total_cents",),
    non_negative=(
        "subtotal_cents",
        "discount_amount_cents",
        "tax_cents",
        "amount_paid_cents",
        "amount_due_cents",
    ),
    ordered=(("billing_period_end", "billing_period_start", False),),
    references=(
        ("customer_id", "customers", "customer_id"),
        ("subscription_id", "subscriptions", "subscription_id"),
    ),
)

INVOICE_LINE_ITEMS = TableSpec(
    name="invoice_line_items",
    columns=_cols(
        ("line_item_id", LONG, True),
        ("invoice_id", LONG, True),
        ("subscription_item_id", LONG, False),
        ("description", STR, False),
        ("quantity", INT, True),
        ("unit_price_cents", LONG, True),
        ("amount_cents", LONG, True),
        ("created_at", TS, True),
    ),
    keys=(("line_item_id",),),
    positive=("quantity",),
    non_negative=("unit_price_cents", "amount_cents"),
    references=(
        ("invoice_id", "invoices", "invoice_id"),
        ("subscription_item_id", "subscription_items", "item_id"),
    ),
)

PAYMENTS = TableSpec(
    name="payments",
    columns=_cols(
        ("payment_id", LONG, True),
        ("invoice_id", LONG, True),
        ("customer_id", LONG, False),
        ("amount_cents", LONG, True),
        ("currency", STR, True),
        ("status", STR, True),
        ("payment_method", STR, False),
        ("failure_reason", STR, False),
        ("attempted_at", TS, True),
        ("created_at", TS, True),
    ),
    keys=(("payment_id",),),
    domains={"status": PAYMENT_STATUSES, "payment_method": PAYMENT_METHODS},
    positive=("amount_cents",),
    references=(
        ("invoice_id", "invoices", "invoice_id"),
        ("customer_id", "customers", "customer_id"),
    ),
    also_required=("customer_id",),
)

REFUNDS = TableSpec(
    name="refunds",
    columns=_cols(
        ("refund_id", LONG, True),
        ("payment_id", LONG, True),
        ("customer_id", LONG, True),
        ("amount_cents", LONG, True),
        ("reason", STR, False),
        ("status", STR, True),
        ("issued_at", TS, True),
        ("created_at", TS, True),
    ),
    keys=(("refund_id",),),
    domains={"status": REFUND_STATUSES},
    positive=("amount_cents",),
    references=(
        ("payment_id", "payments", "payment_id"),
        ("customer_id", "customers", "customer_id"),
    ),
)

PRODUCT_USAGE = TableSpec(
    name="product_usage",
    columns=_cols(
        ("usage_id", LONG, True),
        ("customer_id", LONG, True),
        ("product_id", LONG, True),
        ("month", DATE, True),
        ("active_users", INT, False),
        ("sessions_count", INT, False),
        ("features_used_count", INT, False),
        ("api_calls", INT, False),
        ("data_exported_mb", DEC12, False),
        ("report_views", INT, False),
        ("created_at", TS, True),
    ),
    keys=(("usage_id",), ("customer_id", "product_id", "month")),
    non_negative=USAGE_COUNTS,
    references=(
        ("customer_id", "customers", "customer_id"),
        ("product_id", "products", "product_id"),
    ),
)

SUPPORT_TICKETS = TableSpec(
    name="support_tickets",
    columns=_cols(
        ("ticket_id", LONG, True),
        ("customer_id", LONG, True),
        ("category", STR, False),
        ("priority", STR, False),
        ("status", STR, False),
        ("subject", STR, False),
        ("opened_at", TS, True),
        ("resolved_at", TS, False),
        ("resolution_time_hours", DEC10, False),
        ("csat_score", SHORT, False),
        ("created_at", TS, True),
    ),
    keys=(("ticket_id",),),
    domains={
        "category": TICKET_CATEGORIES,
        "priority": TICKET_PRIORITIES,
        "status": TICKET_STATUSES,
    },
    ranges=(("csat_score", 1, 5),),
    references=(("customer_id", "customers", "customer_id"),),
)

# Load order: every table comes after the tables it references.
LOAD_ORDER: tuple[TableSpec, ...] = (
    PRODUCTS,
    PLANS,
    CUSTOMERS,
    DISCOUNTS,
    SUBSCRIPTIONS,
    SUBSCRIPTION_ITEMS,
    INVOICES,
    INVOICE_LINE_ITEMS,
    PAYMENTS,
    REFUNDS,
    PRODUCT_USAGE,
    SUPPORT_TICKETS,
)

TABLES: dict[str, TableSpec] = {t.name: t for t in LOAD_ORDER}
TABLE_NAMES: tuple[str, ...] = tuple(t.name for t in LOAD_ORDER)
