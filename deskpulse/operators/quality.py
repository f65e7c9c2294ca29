"""Validation of the ticket export before it is ranked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reasons a ticket is quarantined, in the order they are checked.
REASONS = (
    "no_modified",
    "no_created",
    "modified_before_created",
    "unknown_status",
    "unknown_updater",
    "unknown_creator",
    "solved_without_time",
)


def ticket_quality_check(tickets: DataFrame, users: DataFrame) -> DataFrame:
    """One row per ticket and rule it fails: ``ticket_id, reason``.

    An id counts as known only when a users row has it, so 0 is unknown
    unless such an account exists.
    """
    ids = users.select("user_id")
    updaters = ids.select(F.col("user_id").alias("last_updater_id"), F.lit(True).alias("_updater_known"))
    creators = ids.select(F.col("user_id").alias("creator_id"), F.lit(True).alias("_creator_known"))
    flagged = tickets.join(updaters, "last_updater_id", "left").join(creators, "creator_id", "left")
    checks = {
        "no_modified": F.col("modified_at").isNull(),
        "no_created": F.col("created_at").isNull(),
        "modified_before_created": F.col("modified_at") < F.col("created_at"),
        "unknown_status": F.col("status").isNull() | ~F.col("status").between(1, 6),
        "unknown_updater": F.col("_updater_known").isNull(),
        "unknown_creator": F.col("_creator_known").isNull(),
        "solved_without_time": F.col("status").isin(5, 6) & F.col("solved_at").isNull(),
    }
    reasons = F.array(*[F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in REASONS])
    return flagged.select("ticket_id", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
