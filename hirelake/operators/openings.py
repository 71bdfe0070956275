"""How long jobs stay open, and how many are open at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions import text as X
from hirelake.operators.analytics import capture_order, identified

UNNAMED = ["", "Unknown", "Not Available"]


def hirer_response_load(records: DataFrame) -> DataFrame:
    """hiring_team_name, week_start, open_jobs and load_rank of every week in which a
    named hiring-team member has a job open, from its first to its last capture.

    Openings and closings are counted per week and summed up; weeks in which
    nothing changes are filled in afterwards."""
    jobs = (identified(records).filter(~F.col("hiring_team_name").isin(UNNAMED)).groupBy("hiring_team_name", "job_id")
            .agg(F.min("week_start").alias("first"), F.max("week_start").alias("last")))
    events = F.array(F.struct(F.col("first").alias("week"), F.lit(1).alias("change")), F.struct(F.date_add("last", 7).alias("week"), F.lit(-1).alias("change")))
    changes = jobs.select("hiring_team_name", F.explode(events).alias("_e")).groupBy("hiring_team_name", "_e.week").agg(F.sum("_e.change").alias("change"))
    weeks = Window.partitionBy("hiring_team_name").orderBy("week")
    running = changes.select("hiring_team_name", "week", F.lead("week").over(weeks).alias("next"), F.sum("change").over(weeks).alias("open_jobs")).filter("open_jobs > 0")
    load = running.select("hiring_team_name", F.explode(F.sequence("week", F.date_sub("next", 7), F.expr("interval 7 days"))).alias("week_start"), "open_jobs")
    # Ranks come from the number of hirers per week and load, not from a sort of all hirers.
    heavier = Window.partitionBy("week_start").orderBy(F.desc("open_jobs")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (load.groupBy("week_start", "open_jobs").agg(F.count(F.lit(1)).alias("_n"))
             .select("week_start", "open_jobs", (F.coalesce(F.sum("_n").over(heavier), F.lit(0)) + 1).cast("int").alias("load_rank")))
    return load.join(ranks, ["week_start", "open_jobs"]).select("hiring_team_name", "week_start", "open_jobs", "load_rank")


def time_to_close_by_sector(records: DataFrame, closed_after: int = 14) -> DataFrame:
    """sector, days, at_risk, closed and share_open: the Kaplan-Meier estimate of the
    share of jobs still advertised after ``days``.

    A job is closed once it has not been captured for more than ``closed_after``
    days before the latest capture; the age of the others is only a lower bound."""
    latest = records.agg(F.max("capture_date")).head()[0]
    jobs = identified(records).groupBy("job_id").agg(F.min("capture_date").alias("first"), F.max("capture_date").alias("last"),
                                                     F.max_by(F.struct("sector"), capture_order()).alias("_s"))
    ages = (jobs.groupBy("_s.sector", F.datediff("last", "first").alias("days"))
            .agg(F.count(F.lit(1)).alias("jobs"), F.count_if(F.datediff(F.lit(latest), F.col("last")) > closed_after).alias("closed")))
    by_age = Window.partitionBy("sector").orderBy("days")
    at_risk = F.sum("jobs").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    kept = ages.withColumn("at_risk", at_risk).filter("closed > 0")
    open_share = F.product(1 - F.col("closed") / F.col("at_risk")).over(by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return kept.select("sector", "days", "at_risk", "closed", open_share.alias("share_open"))


def vacancy_flow_by_week(records: DataFrame, clusters: DataFrame, pause: int = 14) -> DataFrame:
    """sector, week_start, opened, closed and open_at_end: vacancies that open and close in
    each week from the sector's first to the latest capture, and those open after it.

    ``clusters`` (job_id, cluster_id) groups jobs that are likely the same opening.  A job
    of a cluster continues a vacancy if it appears at most ``pause`` days after the others
    were last seen, else it opens another one.  A vacancy not seen for more than ``pause``
    days is closed.  Its sector is that of its latest record."""
    latest = F.lit(records.agg(F.max("capture_date")).head()[0]).cast("date")
    jobs = identified(records).groupBy("job_id").agg(F.min("capture_date").alias("first"), F.max("capture_date").alias("last"),
                                                     F.max(capture_order()).alias("_order"), F.max_by(F.struct("sector"), capture_order()).alias("_s"))
    last_state = [F.max("last").alias("last"), F.max_by("_s", "_order").alias("_s")]
    # However many jobs a cluster has, only one row per day of it is put in order.
    days = (jobs.join(clusters.select("job_id", "cluster_id"), "job_id").groupBy("cluster_id", "first").agg(*last_state, F.max("_order").alias("_order")))
    by_day = Window.partitionBy("cluster_id").orderBy("first")
    seen = F.max("last").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.datediff("first", seen) > pause, F.lit(True)).cast("int")
    vacancies = (days.withColumn("_opens", opens).withColumn("_n", F.sum("_opens").over(by_day))
                 .groupBy("cluster_id", "_n").agg(F.min("first").alias("first"), *last_state))
    closed = (F.datediff(latest, "last") > pause).cast("long")
    event = lambda day, opened, closed: F.struct(X.monday_of(day).alias("week_start"), opened.cast("long").alias("opened"), closed.cast("long").alias("closed"))
    events = F.array(event(F.col("first"), F.lit(1), F.lit(0)), event(F.col("last"), F.lit(0), closed))
    changes = vacancies.select("_s.sector", F.explode(events).alias("_e")).groupBy("sector", "_e.week_start").agg(F.sum("_e.opened").alias("opened"), F.sum("_e.closed").alias("closed"))
    weeks = changes.groupBy("sector").agg(F.min("week_start").alias("_first")).select(
        "sector", F.explode(F.sequence("_first", X.monday_of(latest), F.expr("interval 7 days"))).alias("week_start"), F.lit(0).alias("opened"), F.lit(0).alias("closed"))
    flow = changes.unionByName(weeks).groupBy("sector", "week_start").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    return flow.withColumn("open_at_end", F.sum(F.col("opened") - F.col("closed")).over(Window.partitionBy("sector").orderBy("week_start")))
