"""Stock event jobs: typing, applying, balances, latest state and delivery checks.

Every job takes a session and a landing folder. The event feed is the
largest table and one product code may hold a large share of it, so the
per-product results are aggregates that Spark combines partially inside
each task before the shuffle (``sum``, ``count``, ``max_by``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.operators import events as ev_ops
from goldleaf.operators import movements
from goldleaf.plans.jobs import open_tables
from goldleaf.session import save


def event_cleanse(spark: SparkSession, root: str) -> DataFrame:
    """Valid staged events typed: time, kind code, stock effect and signed quantity."""
    ev = ev_ops.cleansed_events(open_tables(spark, root))
    return ev.select(
        "idem_key", "product_cd", "store_id", "event_ts", "event_kind_cd", "stock_effect_cd", "signed_qty"
    )


def event_apply(spark: SparkSession, root: str) -> DataFrame:
    """Each cleansed event marked COMPLETED (it moves stock) or SKIPPED."""
    status, _ = ev_ops.event_apply(ev_ops.cleansed_events(open_tables(spark, root)))
    return status


def event_apply_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per event batch, the number of completed and skipped events."""
    _, counts = ev_ops.event_apply(ev_ops.cleansed_events(open_tables(spark, root)))
    return counts


def stock_balance(spark: SparkSession, root: str) -> DataFrame:
    """Current balance per (product, store) from all valid stock movements."""
    return ev_ops.stock_balance(ev_ops.cleansed_events(open_tables(spark, root)))


def product_oper_state(spark: SparkSession, root: str) -> DataFrame:
    """Each product's last movement: kind, store and time."""
    return ev_ops.product_oper_state(ev_ops.cleansed_events(open_tables(spark, root)))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Per event file, valid events and those that arrived more than two days late."""
    return ev_ops.late_event_report(ev_ops.cleansed_events(open_tables(spark, root)))


def duplicate_event_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Event records delivered more than once, with their number of copies."""
    return ev_ops.duplicate_deliveries(open_tables(spark, root).stock_event_feed)


def _stored_events(spark: SparkSession, root: str) -> DataFrame:
    """Cleansed events, stored for jobs that read them several times."""
    return save(ev_ops.cleansed_events(open_tables(spark, root)).drop("company_cd", "modified_at"))


def stock_reversal(spark: SparkSession, root: str) -> DataFrame:
    """Each cancellation with the stock movement it cancels."""
    return movements.reversals(_stored_events(spark, root))


def net_stock_balance(spark: SparkSession, root: str) -> DataFrame:
    """Stock balances net of cancelled movements."""
    events = _stored_events(spark, root)
    return movements.net_balance(events, movements.reversals(events))


def product_lifecycle_state(spark: SparkSession, root: str) -> DataFrame:
    """The transfer, repair, reservation and consignment state of each product."""
    events = _stored_events(spark, root)
    return movements.lifecycle_state(events, movements.reversals(events))
