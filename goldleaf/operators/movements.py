"""Cancelled stock movements, net balances and the operating state of products.

A cancellation undoes the latest earlier movement of its product and store that
is still open, as a closing bracket closes the last open one. Brackets pair up
without keeping a stack: a running count of movements less cancellations gives
each event a level, and the partner of a cancellation is the last movement on
its level. Both steps work on ranges of events, so a product with a large share
of all events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.operators.events import EFFECTS_WITH_STOCK
from goldleaf.operators.sequence import carry_forward, running_sum

CANCEL = "CXL"
ORDER = ["event_ts", "file_id", "line_no"]

# What an event kind makes of a product's state: (kind, state column, state). Kinds of the plain feed come first.
TRANSITIONS = [
    ("TOUT", "transfer_status_cd", "TRANSFER_MOVING"),
    ("TIN", "transfer_status_cd", "TRANSFER_NONE"),
    ("TRANSFER_OUT", "transfer_status_cd", "TRANSFER_MOVING"),
    ("TRANSFER_IN", "transfer_status_cd", "TRANSFER_NONE"),
    ("REPAIR_OUT", "repair_status_cd", "REPAIR_IN_REPAIR"),
    ("REPAIR_IN", "repair_status_cd", "REPAIR_NONE"),
    ("RESERVE_SET", "reservation_status_cd", "RESERVATION_RESERVED"),
    ("RESERVE_UNSET", "reservation_status_cd", "RESERVATION_NONE"),
    ("CONSIGN_START", "consignment_status_cd", "CONSIGNMENT_CONSIGNING"),
    ("CONSIGN_END", "consignment_status_cd", "CONSIGNMENT_NONE"),
    # A sold product is neither reserved nor on its way any more.
    ("OUT", "reservation_status_cd", "RESERVATION_NONE"),
    ("OUT", "transfer_status_cd", "TRANSFER_NONE"),
]
UNKNOWN = {
    "transfer_status_cd": "TRANSFER_STATUS_UNKNOWN",
    "repair_status_cd": "REPAIR_STATUS_UNKNOWN",
    "reservation_status_cd": "RESERVATION_STATUS_UNKNOWN",
    "consignment_status_cd": "CONSIGNMENT_STATUS_UNKNOWN",
}


def reversals(events: DataFrame) -> DataFrame:
    """One row per cancellation: the movement it undoes (``reversal_idem_key``, null if none is open) and ``reversed_qty``.

    ``events`` are typed events with ``file_id`` and ``line_no``. The order in
    which they arrive does not matter; a null store is a store of its own.
    """
    cancels = F.col("event_kind_cd") == CANCEL
    moves = F.col("stock_effect_cd").isin(*EFFECTS_WITH_STOCK)
    place = F.concat_ws("\u0001", "product_cd", F.coalesce("store_id", F.lit("\u0002")))
    steps = events.filter(cancels | moves).select("idem_key", "product_cd", "store_id", *ORDER, "signed_qty", "event_kind_cd", "stock_effect_cd", place.alias("_place"), F.when(cancels, -1).otherwise(1).alias("_step"))
    # Only places with a cancellation need their movements put in order.
    steps = steps.join(steps.filter(cancels).select("_place").distinct(), "_place", "left_semi")
    levels = running_sum(steps, ["_place"], ORDER, "_step", "_level").withColumn("_level", F.col("_level") + F.when(cancels, 1).otherwise(0))
    # Movements and cancellations take turns on a level, so the event before a cancellation is an open movement or none.
    levels = levels.withColumn("_event", F.struct("idem_key", "signed_qty", moves.alias("moves")))
    found = carry_forward(levels, ["_place", "_level"], ORDER, ["_event"]).filter(cancels)
    open_move = F.col("prev__event.moves")
    return found.select(
        "idem_key", "product_cd", "store_id", "event_ts",
        F.when(open_move, F.col("prev__event.idem_key")).alias("reversal_idem_key"),
        F.when(open_move, -F.col("prev__event.signed_qty")).otherwise(0).cast("decimal(18,4)").alias("reversed_qty"),
    )


def net_balance(events: DataFrame, undone: DataFrame) -> DataFrame:
    """Balance per product and store net of cancelled movements, with the number of cancellations that undid one."""
    place = ["product_cd", "store_id"]
    quantities = events.select(*place, F.col("signed_qty").alias("qty"), F.lit(0).alias("undid"))
    back = undone.select(*place, "reversed_qty", F.col("reversal_idem_key").isNotNull().cast("int"))
    return quantities.union(back).groupBy(*place).agg(F.sum("qty").cast("decimal(38,4)").alias("balance"), F.sum("undid").alias("cancelled"))


def lifecycle_state(events: DataFrame, undone: DataFrame) -> DataFrame:
    """One current state each for transfer, repair, reservation and consignment per product.

    The last event that says something about a state decides it; events that a
    cancellation undid say nothing. A state that no event mentions is unknown.
    ``current_store_id`` and the last event's kind and time are those of the last
    event that was not undone.
    """
    standing = events.filter(F.col("event_kind_cd") != CANCEL).join(undone.select(F.col("reversal_idem_key").alias("idem_key")).filter("idem_key is not null"), "idem_key", "left_anti")
    order = F.struct(*ORDER)

    def last(value: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), order))

    def state(column: str) -> Column:
        says = F.coalesce(*[F.when(F.col("event_kind_cd") == kind, F.lit(new)) for kind, of, new in TRANSITIONS if of == column])
        return F.coalesce(last(says), F.lit(UNKNOWN[column])).alias(column)

    return standing.groupBy("product_cd").agg(
        *map(state, UNKNOWN), last(F.col("store_id")).alias("current_store_id"), F.max_by("event_kind_cd", order).alias("last_event_kind_cd"), F.max("event_ts").alias("last_event_ts")
    )
