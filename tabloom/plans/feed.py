"""Current bureau credits from a feed of entries that correct, withdraw and arrive late.

Every entry has a number, and a credit's entry with the greatest number is
the current one. Taking the greatest is the same in any order and any number
of times, so deliveries may come late, twice or out of order.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.plans.common import Job
from tabloom.sources.stores import Stage

CREDIT = "sk_id_bureau"
ENTRY = ["entry_id", "withdrawn", "sk_id_curr", "credit_active", "days_credit", "amt_credit_sum_debt"]


def newest_entries(entries: DataFrame) -> DataFrame:
    """The entry of greatest number for each credit; repeated entries are combined before the shuffle."""
    return entries.groupBy(CREDIT).agg(F.max(F.struct(*ENTRY)).alias("_e")).select(CREDIT, "_e.*")


def applied_deliveries(current: Stage) -> tuple[str | None, set[str]]:
    """The build that the stored credits belong to, and the deliveries in it.

    A version is named after its build and the delivery that it added.
    """
    names = [marker.split("-", 1)[1].split(".", 1) for marker in current.versions()]
    build = names[-1][0] if names else None
    return build, {delivery for own, delivery in names if own == build}


def apply_delivery(current: Stage, entries: DataFrame, name: str, anew: bool = False) -> None:
    """Merge one delivery into the stored credits, unless the delivery of that name is already in them.

    ``anew`` starts another build with this delivery alone.
    """
    build, known = applied_deliveries(current)
    if anew or build is None:
        build, known = uuid.uuid4().hex[:12], set()
    if name in known:
        return
    entries = entries.select(CREDIT, *ENTRY)
    if known:
        entries = current.read().unionByName(entries)
    current.write(newest_entries(entries), version=f"{build}.{name}")


def applicant_credits(current: DataFrame) -> DataFrame:
    """Per applicant, the credits that are not withdrawn: number, active ones, debt and latest start."""
    return (current.where(~F.coalesce("withdrawn", F.lit(False))).groupBy("sk_id_curr")
            .agg(F.count(F.lit(1)).alias("credits"), F.count_if(F.col("credit_active").eqNullSafe("Active")).alias("active"),
                 F.coalesce(F.sum("amt_credit_sum_debt"), F.lit(0.0)).alias("debt"),
                 F.max("days_credit").alias("latest_days_credit")))


def bureau_deliveries_apply(spark: SparkSession, base: str) -> DataFrame:
    """Apply each delivery of the feed as an update of its own and summarise the credits per applicant.

    A stopped run goes on after the last delivery stored. If a delivery that is
    in the stored credits has changed or is gone, they are built anew.
    """
    job = Job(spark, base, "bureau_feed")
    feed, current = job.tables.bureau_deliveries, job.stage("current_credits")
    rows = F.sum(F.xxhash64(CREDIT, *ENTRY).cast("decimal(38,0)"))
    # one row per delivery
    parts = feed.groupBy("delivery").agg(F.count(F.lit(1)).alias("n"), F.max("entry_id").alias("last"), rows.alias("rows")).collect()
    names = {hashlib.sha1(repr(tuple(p)).encode()).hexdigest()[:16]: p for p in sorted(parts, key=lambda p: (p["last"], str(p["delivery"])))}
    anew = not applied_deliveries(current)[1] <= set(names)
    for name, part in names.items():
        apply_delivery(current, feed.where(F.col("delivery").eqNullSafe(F.lit(part["delivery"]))), name, anew)
        anew = False
    return applicant_credits(current.read() if parts else newest_entries(feed))


# ---------------------------------------------------------------- SQL statement of the query (DuckDB), for tests

BUREAU_DELIVERIES_APPLY_SQL = """
WITH newest AS (SELECT * FROM bureau_deliveries
                QUALIFY row_number() OVER (PARTITION BY sk_id_bureau ORDER BY entry_id DESC) = 1)
SELECT sk_id_curr, count(*) AS credits, count(*) FILTER (WHERE credit_active = 'Active') AS active,
       coalesce(sum(amt_credit_sum_debt), 0) AS debt, max(days_credit) AS latest_days_credit
FROM newest WHERE NOT withdrawn GROUP BY sk_id_curr
"""
