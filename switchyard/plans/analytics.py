"""Trend and performance analytics built on the monthly summaries.

Every multi-month job computes its whole month range in one pass (see
``summaries``), so a range costs about as much as one month and each month
equals its single-month summaries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions import periods as P
from switchyard.plans.casework import case_lifecycle_timeline
from switchyard.plans.summaries import CELL, placed_rows, summary, summary_rows, weighted_rows
from switchyard.sources.tables import SwitchingTables

# Reference SQL of the supply point switch histories.
SUPPLY_POINT_SWITCH_HISTORY_SQL = """
WITH k AS (SELECT DISTINCT * FROM switch_cases)
SELECT sp.supply_point_id, sp.cups, count(DISTINCT k.case_id) AS n_cases, count(DISTINCT k.contract_id) AS n_contracts,
       count(DISTINCT c.distributor_id) AS n_distributors, min(k.created_at) AS first_case_at, max(k.created_at) AS last_case_at
FROM supply_points sp JOIN k ON k.supply_point_id = sp.supply_point_id
LEFT JOIN contracts c ON c.contract_id = k.contract_id
GROUP BY sp.supply_point_id, sp.cups
"""


def _tagged(tables: SwitchingTables, kinds, first: str, last: str) -> DataFrame:
    return weighted_rows(tables, kinds, first, last).select("month", F.col("summary").alias("term"), *CELL, "weight")


def _terms(rows: DataFrame, terms) -> list:
    return [F.sum(F.when(F.col("term") == t, F.col("weight")).otherwise(0)).cast("bigint").alias(t) for t in terms]


def flow_balance(tables: SwitchingTables, first: str, last: str) -> DataFrame:
    """Monthly request and activation flow residuals per cell.

    request = unanswered(m-1) + sent - accepted - rejected - unanswered(m) - cancelled
    activation = unactivated(m-1) + accepted - activated - cancelled - unactivated(m)

    All terms come from one pass over the range starting a month early; a
    month-end backlog also counts, shifted by one, as the opening backlog of
    the next month.
    """
    lo, hi = P.month_number(first), P.month_number(last)
    rows = _tagged(
        tables,
        ["sent", "accepted", "rejected", "activated", "cancelled", "unanswered", "unactivated"],
        P.month_label(lo - 1),
        last,
    )
    backlog = F.col("term").isin("unanswered", "unactivated")
    rows = rows.withColumn("later", F.explode(F.when(backlog, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    term = F.when(F.col("later") == 1, F.concat("term", F.lit("_prev"))).otherwise(F.col("term"))
    rows = rows.withColumn("term", term).withColumn("month", F.col("month") + F.col("later"))
    terms = ["sent", "accepted", "rejected", "activated", "cancelled", "unanswered", "unactivated",
             "unanswered_prev", "unactivated_prev"]
    cells = rows.filter(F.col("month").between(lo, hi)).groupBy("month", *CELL).agg(*_terms(rows, terms))
    c = F.col
    return cells.select(
        *CELL,
        P.label_of("month").alias("month"),
        (c("unanswered_prev") + c("sent") - c("accepted") - c("rejected") - c("unanswered") - c("cancelled"))
        .cast("bigint").alias("request_residual"),
        (c("unactivated_prev") + c("accepted") - c("activated") - c("cancelled") - c("unactivated"))
        .cast("bigint").alias("activation_residual"),
    )


def active_customer_balance(tables: SwitchingTables, first: str, last: str) -> DataFrame:
    """Whether active customers plus activations equal dropouts plus the customers still active, per month and cell.

    An activation lasts until the next dropout of its contract, or of its case if it has no
    contract.  Each changes the number of active customers of the activation's cell once up and once
    down, so a running sum over the months with changes gives that number at every month end.
    """
    lo, hi = P.month_number(first), P.month_number(last)
    rows = weighted_rows(tables, ["activated", "dropout"], "1000-01", last).select("summary", "month", "t", "contract_id", "case_id", "detail_id", *CELL)
    key = lambda name: F.when(F.col(name).isNotNull(), F.struct(F.lit(name).alias("of"), F.col(name).alias("id")))
    contract, case, alone = (key(name) for name in ("contract_id", "case_id", "detail_id"))
    activation = F.col("summary") == "activated"
    keys = F.when(activation, F.array(F.coalesce(contract, case, alone))).otherwise(F.array_compact(F.array(alone, contract, case)))
    rows = rows.select("summary", "month", "t", *CELL, F.posexplode(keys).alias("place", "key"))
    onward = Window.partitionBy("key").orderBy("t").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    end = P.month_index(F.min(F.when(~activation, F.col("t"))).over(onward))
    rows = rows.withColumn("end", end).where(activation | (F.col("place") == 0))
    change = lambda month, active, activated, dropouts: F.struct(
        F.greatest(month, F.lit(lo - 1)).alias("month"), *[F.lit(n).cast("bigint").alias(c) for n, c in ((active, "active"), (activated, "activated"), (dropouts, "dropouts"))]
    )
    ends = F.when(F.col("end") <= hi, change(F.col("end"), -1, 0, 0))
    changes = F.when(activation, F.array_compact(F.array(change(F.col("month"), 1, 1, 0), ends))).otherwise(F.array(change(F.col("month"), 0, 0, 1)))
    monthly = rows.select(*CELL, F.inline(changes)).groupBy(*CELL, "month").agg(*[F.sum(c).alias(c) for c in ("active", "activated", "dropouts")])
    cell = Window.partitionBy(*CELL).orderBy("month")
    monthly = monthly.withColumns({"closing": F.sum("active").over(cell), "next": F.coalesce(F.lead("month").over(cell), F.lit(hi + 1))})
    # Months without changes have the numbers of the last one that has some.
    monthly = monthly.withColumn("changed", F.col("month")).withColumn("month", F.explode(F.sequence("month", F.col("next") - 1))).where(F.col("month") >= lo)
    own = lambda name: F.when(F.col("month") == F.col("changed"), F.col(name)).otherwise(0).alias(name)
    numbers = monthly.select(*CELL, P.label_of("month").alias("month"), "closing", *[own(c) for c in ("active", "activated", "dropouts")])
    numbers = numbers.withColumn("opening", F.col("closing") - F.col("active")).where("opening != 0 OR activated != 0 OR dropouts != 0 OR closing != 0")
    return numbers.select(*CELL, "month", "opening", "activated", "dropouts", "closing", F.expr("opening + activated - dropouts - closing").alias("residual"))


def monthly_cell_series(tables: SwitchingTables, first: str, last: str) -> DataFrame:
    """Sent, accepted, rejected, activated, cancelled and dropout counts per month and cell."""
    kinds = ["sent", "accepted", "rejected", "activated", "cancelled", "dropout"]
    rows = _tagged(tables, kinds, first, last)
    cells = rows.groupBy("month", *CELL).agg(*_terms(rows, kinds))
    return cells.select(
        *CELL,
        P.label_of("month").alias("month"),
        "sent",
        "accepted",
        "rejected",
        "activated",
        "cancelled",
        F.col("dropout").alias("dropouts"),
    )


def backlog_month_ends(tables: SwitchingTables, first: str, last: str) -> DataFrame:
    """Unanswered and unactivated requests at each month end, per change type."""
    rows = _tagged(tables, ["unanswered", "unactivated"], first, last)
    return rows.groupBy("month", "change_type").agg(*_terms(rows, ["unanswered", "unactivated"])).select(
        P.label_of("month").alias("month"), "change_type", "unanswered", "unactivated"
    )


def rejection_reason_trends(tables: SwitchingTables, first: str, last: str) -> DataFrame:
    """Monthly rejections per reason code nationwide, with each reason's share of the month."""
    per_reason = (
        summary_rows(tables, "rejected", first, last)
        .groupBy("month", "reason")
        .agg(F.count("*").cast("bigint").alias("n"))
    )
    month_total = F.sum("n").over(Window.partitionBy("month"))
    return per_reason.select(
        P.label_of("month").alias("month"), "reason", "n", (F.col("n") / month_total).cast("double").alias("share")
    )


def distributor_deadline_scorecard(tables: SwitchingTables, year: int) -> DataFrame:
    """Yearly on-time rates of answers and activations per distributor."""
    first, last = f"{year:04d}-01", f"{year:04d}-12"
    rows = placed_rows(tables, ("accepted", "rejected", "activated"), first, last).select(
        "distributor_id", F.col("summary").alias("kind"), "bucket"
    )
    answer = F.col("kind").isin("accepted", "rejected")
    activation = F.col("kind") == "activated"
    ontime = F.col("bucket") == "ontime"
    agg = rows.groupBy("distributor_id").agg(
        F.count_if(answer).cast("bigint").alias("answers"),
        F.count_if(answer & ontime).cast("bigint").alias("answers_ontime"),
        F.count_if(activation).cast("bigint").alias("activations"),
        F.count_if(activation & ontime).cast("bigint").alias("activations_ontime"),
    )

    def rate(n, total):
        return F.when(F.col(total) > 0, F.col(n) / F.col(total)).cast("double")

    return agg.select(
        "distributor_id",
        "answers",
        "answers_ontime",
        rate("answers_ontime", "answers").alias("answer_ontime_rate"),
        "activations",
        "activations_ontime",
        rate("activations_ontime", "activations").alias("activation_ontime_rate"),
    )


def sent_rollup(tables: SwitchingTables, month: str) -> DataFrame:
    """Sent requests of ``month`` by province, by distributor and in total."""
    cells = summary(tables, "sent", month).select("province_code", "distributor_id", "n")
    none_s, none_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    by_province = cells.groupBy("province_code").agg(F.sum("n").alias("n")).select(
        F.lit("province").alias("level"), "province_code", none_l.alias("distributor_id"), "n"
    )
    by_distributor = cells.groupBy("distributor_id").agg(F.sum("n").alias("n")).select(
        F.lit("distributor").alias("level"), none_s.alias("province_code"), "distributor_id", "n"
    )
    total = cells.agg(F.sum("n").alias("n")).filter(F.col("n").isNotNull()).select(
        F.lit("total").alias("level"), none_s.alias("province_code"), none_l.alias("distributor_id"), "n"
    )
    return by_province.unionByName(by_distributor).unionByName(total).withColumn("n", F.col("n").cast("bigint"))


def approx_answer_delay_quantiles(tables: SwitchingTables, year: int, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of answer days per distributor.

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    sketches map-side, so a distributor holding a fifth of all cases costs no
    more memory than a small one; ``accuracy`` 10000 bounds the rank error
    at 0.01% of the group size.
    """
    timeline = case_lifecycle_timeline(tables).filter(F.year("answered_on") == year).select("case_id", "answer_days")
    distributor = tables.cases("contract_id").join(
        tables.contracts.select("contract_id", "distributor_id"), "contract_id", "left"
    ).select("case_id", "distributor_id")
    values = timeline.join(distributor, "case_id", "left")
    q = F.percentile_approx("answer_days", [0.5, 0.9], accuracy)
    return values.groupBy("distributor_id").agg(F.count("*").cast("bigint").alias("n"), q.alias("q")).select(
        "distributor_id", "n", F.col("q")[0].cast("bigint").alias("p50_days"), F.col("q")[1].cast("bigint").alias("p90_days")
    )


def approx_distinct_supply_points(tables: SwitchingTables, first: str, last: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct supply points with a sent request, per month and province (HyperLogLog++).

    At the default deviation of 1% an error of more than 5% is practically ruled out for any row.
    """
    rows = summary_rows(tables, "sent", first, last).select("month", "province_code", "supply_point_id")
    return (
        rows.groupBy("month", "province_code")
        .agg(
            F.approx_count_distinct("supply_point_id", rsd).alias("supply_points"),
            F.count("supply_point_id").alias("n_known"),
        )
        .filter(F.col("n_known") > 0)
        .select(P.label_of("month").alias("month"), "province_code", F.col("supply_points").cast("bigint"))
    )


def supply_point_switch_history(tables: SwitchingTables) -> DataFrame:
    """Per supply point: cases, contracts and distributors over its switching history."""
    cases = tables.cases("supply_point_id", "contract_id", "created_at", where=F.col("supply_point_id").isNotNull())
    contracts = tables.contracts.select("contract_id", "distributor_id")
    rows = cases.join(contracts, "contract_id", "left")
    per_point = rows.groupBy("supply_point_id").agg(
        F.count("*").alias("n_cases"),
        F.countDistinct("contract_id").alias("n_contracts"),
        F.countDistinct("distributor_id").alias("n_distributors"),
        F.min("created_at").alias("first_case_at"),
        F.max("created_at").alias("last_case_at"),
    )
    points = tables.supply_points.select("supply_point_id", "cups")
    return points.join(per_point, "supply_point_id").select(
        "supply_point_id",
        "cups",
        F.col("n_cases").cast("bigint"),
        F.col("n_contracts").cast("bigint"),
        F.col("n_distributors").cast("bigint"),
        "first_case_at",
        "last_case_at",
    )
