"""Visits over time: who is present, which counts can be published, and how deliveries change the records.

All of these work on one current row per arrival record. They count before
they do anything else, so later steps see a few rows per state, month or
delivery, and no state or month is ever one task's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions import parse_mmddyyyy
from portolan.operators.relational import lookup_join
from portolan.plans.staging import arrival_columns
from portolan.sources.files import written

#: Smallest group of travellers that is published.
MIN_GROUP = 10
#: Columns of published groups, finest level first.
RELEASE_LEVELS = (("year", "month", "cit", "addr", "visa"), ("year", "month", "cit", "visa"), ("year", "month", "visa"))

#: Known at arrival and used to estimate a stay, most specific combination first.
STAY_LEVELS = (("visatype", "visa", "admitted", "month"), ("visatype", "visa", "admitted"), ("visatype",), ())
#: Fewest known stays that a combination needs before its median is used.
MIN_STAYS = 200


def visitors_present_by_day(current: DataFrame) -> DataFrame:
    """``(addr, day, visitors)`` for every day on which somebody is present.

    A stay adds one visitor on its first day and removes one after its last,
    so its length costs nothing. Running sums over those changes give the
    stretches between them, which are then written out day by day, one year
    of a stretch at a time.
    """
    stays = current.where(F.col("depdate") >= F.col("arrdate"))
    change = lambda day, n: F.struct(day.alias("day"), F.lit(n).cast("bigint").alias("change"))
    events = stays.select("addr", F.inline(F.array(change(F.col("arrdate"), 1), change(F.date_add("depdate", 1), -1))))
    changes = events.groupBy("addr", "day").agg(F.sum("change").alias("change")).where(F.col("change") != 0)
    order = Window.partitionBy("addr").orderBy("day")
    spans = changes.select("addr", "day", F.sum("change").over(order).alias("visitors"), F.date_sub(F.lead("day").over(order), 1).alias("last"))
    years = spans.where(F.col("visitors") > 0).withColumn("year", F.explode(F.sequence(F.year("day"), F.year("last"))))
    first = F.greatest("day", F.make_date("year", F.lit(1), F.lit(1)))
    last = F.least("last", F.make_date("year", F.lit(12), F.lit(31)))
    return years.select("addr", F.explode(F.sequence(first, last)).alias("day"), "visitors")


def public_release(current: DataFrame, minimum: int = MIN_GROUP) -> DataFrame:
    """Arrival counts of the finest groups with at least ``minimum`` rows; ``level`` is NULL for what must be withheld.

    What one level can't release is grouped again by the next, coarser one.
    Every record counts in exactly one row.
    """
    finest = RELEASE_LEVELS[0]
    whole = [F.col(c).try_cast("int").alias(c) if c in ("year", "month") else F.col(c) for c in finest]
    left = written(current.select(*whole).groupBy(*finest).agg(F.count(F.lit(1)).alias("arrivals")), "release-groups")
    parts, types = [], dict(left.dtypes)
    for level, keys in enumerate(RELEASE_LEVELS, start=1):
        groups = left.groupBy(*keys).agg(F.sum("arrivals").alias("arrivals"))
        enough = F.col("arrivals") >= minimum
        last = level == len(RELEASE_LEVELS)
        parts.append((groups if last else groups.where(enough)).select(
            F.when(enough, level).cast("int").alias("level"),
            *[(F.col(c) if c in keys else F.lit(None).cast(types[c])).alias(c) for c in finest], "arrivals"))
        left = groups.where(~enough)
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def delivery_changes(raw: DataFrame) -> DataFrame:
    """What each monthly delivery added and replaced when all are merged in filing order.

    A delivery is all raw rows of one filing month; rows without one come
    first. Each record id is new in its first delivery and replaced in later
    ones, so one pass over the ids gives the report of the whole replay.
    """
    kept = arrival_columns(raw)
    values = [F.col(c) for c in kept.columns]
    missing = [c.isNull() for c in values]  # hashed too, since a hash passes over NULLs
    # Dealt by id once, which every step up to the counts per delivery can use. Rows only need to be told apart
    # within an id and month, so two 64-bit hashes travel in place of all their values. Two different rows would
    # have to agree in both to count as a repeat, a chance of about 1 in 2^128.
    dealt = kept.select("cicid", F.substring("dtadfile", 1, 6).alias("delivery"), F.xxhash64(*values, *missing).alias("row"),
                        F.xxhash64(*missing, *reversed(values)).alias("row_again")).repartition("cicid")
    rows = dealt.groupBy(*dealt.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_id = rows.groupBy("delivery", "cicid").agg(F.sum("copies").alias("delivered"), F.count(F.lit(1)).alias("records"))
    # At most one entry per delivery, however often an id repeats; a missing month sorts first.
    in_order = per_id.groupBy("cicid").agg(F.sort_array(F.collect_list(F.struct("delivery", "delivered", "records"))).alias("all"))
    entries = in_order.select(F.posexplode("all").alias("place", "one"))
    report = entries.groupBy("one.delivery").agg(
        F.sum("one.delivered").alias("delivered"), F.sum("one.records").alias("records"),
        F.count_if(F.col("place") == 0).alias("new_ids"), F.count_if(F.col("place") > 0).alias("replaced_ids"))
    so_far = Window.orderBy(F.col("delivery").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return report.withColumn("table_rows", F.sum("new_ids").over(so_far))  # one row per month


def known_at_arrival(current: DataFrame) -> DataFrame:
    """Dated arrivals with ``stay_days`` (NULL if unknown) and what estimates may use."""
    stay = F.when(F.col("depdate") >= F.col("arrdate"), F.datediff("depdate", "arrdate"))
    allowed = F.datediff(parse_mmddyyyy("dtaddto"), F.col("arrdate"))
    band = F.when(allowed.isNull(), "open").when(allowed <= 90, "90").when(allowed <= 180, "180").otherwise("longer")
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    return current.where(F.col("arrdate").isNotNull()).select(
        "cicid", "arrdate", text("visatype"), text("visa"), text("month"), band.alias("admitted"), stay.alias("stay_days"))


def median_stays(learning: DataFrame, keys: tuple[str, ...], least: int) -> DataFrame:
    """``(*keys, median)`` from ``learning`` (stays counted by days), for groups of at least ``least`` stays."""
    days = learning.groupBy(*keys, "stay_days").agg(F.sum("stays").alias("stays"))
    group = Window.partitionBy(*keys)
    running = F.sum("stays").over(group.orderBy("stay_days"))
    counted = days.withColumns({"before": running, "total": F.sum("stays").over(group)})
    return (counted.where((F.col("total") >= least) & (2 * F.col("before") >= F.col("total")))
            .groupBy(*keys).agg(F.min("stay_days").alias("median")))


def estimate_missing_departures(current: DataFrame, held_out: Column | None = None, least: int = MIN_STAYS) -> DataFrame:
    """Estimated departures of arrivals without a usable one, and of the held-out ones.

    The median is what minimises the absolute error, so each stay is estimated
    by the median of the most specific group of ``STAY_LEVELS`` that has
    enough known stays. ``held_out`` picks known stays that are estimated but
    not learnt from, by default ids divisible by 5. Stays are counted by group
    and length first; medians are exact and come from those counts. With
    nothing to learn from, the estimate is 0 days.
    """
    held_out = F.coalesce(F.pmod("cicid", F.lit(5)) == 0, F.lit(False)) if held_out is None else held_out
    rows = written(known_at_arrival(current).withColumn("held", held_out), "stays")
    learning = written(rows.where("stay_days is not null and not held").groupBy(*STAY_LEVELS[0], "stay_days").agg(
        F.count(F.lit(1)).alias("stays")), "stay-counts")
    out = rows.where("stay_days is null or held")
    names = []
    for i, keys in enumerate(STAY_LEVELS):
        keys = keys or ("everyone",)
        medians = median_stays(learning.withColumn("everyone", F.lit("")), keys, least if i < len(STAY_LEVELS) - 1 else 1)
        out = lookup_join(out.withColumn("everyone", F.lit("")), medians.withColumnRenamed("median", f"median{i}"), keys, keys)
        names.append(f"median{i}")
    days = F.coalesce(*names, F.lit(0))
    return out.select("cicid", "arrdate", "stay_days", days.alias("estimated_days"), F.date_add("arrdate", days).alias("estimated_depdate"))
