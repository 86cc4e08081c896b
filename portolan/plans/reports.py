"""Reports over staged arrivals, demographics, airports and temperatures.

All of them are aggregates. Grouping keys that can be hot (a port with a
tenth of all rows, a state with a quarter) are handled by Spark's partial
aggregation, which combines rows inside each task before the shuffle.
Windows only ever run over already aggregated rows: at most one row per
port and day, or per port and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions import parse_mmddyyyy, parse_yyyymmdd
from portolan.operators.relational import broadcast_if_bounded
from portolan.session import checkpoint_dir


def _n(name: str) -> Column:
    return F.count(F.lit(1)).alias(name)


def _year_month(date_or_num: str, from_date: bool = False) -> list[Column]:
    if from_date:
        return [F.year(date_or_num).alias("year"), F.month(date_or_num).alias("month")]
    return [F.col("year").try_cast("int").alias("year"), F.col("month").try_cast("int").alias("month")]


def settle(small: DataFrame) -> DataFrame:
    """Checkpoint an aggregated (small) frame so later reads do not recompute it."""
    checkpoint_dir(small.sparkSession)
    return small.checkpoint(eager=True)


def scalar(small: DataFrame, expr: Column):
    """One value of an aggregate over a small, settled frame."""
    return small.agg(expr.alias("_v")).first()["_v"]


def admission_number_reuse(arrivals: DataFrame) -> DataFrame:
    """Admission numbers (not NULL, not 0) carried by two or more record ids.

    Counted in two aggregates: distinct (admnum, cicid) pairs, then pairs
    per admnum, so a much-reused number is combined inside each task.
    """
    pairs = (arrivals.where(F.col("admnum").isNotNull() & (F.col("admnum") != 0))
             .select("admnum", "cicid").distinct())
    per = pairs.groupBy("admnum").agg(F.count("cicid").alias("records"))
    return per.where(F.col("records") >= 2)


def age_birth_year_mismatch(arrivals: DataFrame) -> DataFrame:
    """Arrivals whose age differs from arrival year minus birth year."""
    diff = F.col("year") - F.col("biryear") - F.col("bir")
    kept = arrivals.where(
        F.col("year").isNotNull() & F.col("bir").isNotNull() & F.col("biryear").isNotNull()
        & ((F.col("year") - F.col("biryear")) != F.col("bir"))
    )
    return kept.select("cicid", "year", "bir", "biryear", diff.alias("difference"))


def airline_share_by_port(arrivals: DataFrame) -> DataFrame:
    """Each carrier's share of the arrivals with a known carrier at every port."""
    counts = arrivals.where(F.col("airline").isNotNull()).groupBy("port", "airline").agg(_n("arrivals"))
    port_total = F.sum("arrivals").over(Window.partitionBy("port"))
    return counts.select("port", "airline", "arrivals", (F.col("arrivals") / port_total).alias("share"))


def airport_types_by_region(airports_raw: DataFrame) -> DataFrame:
    return airports_raw.groupBy("iso_region", "type").agg(_n("airports"))


def approx_distinct_admissions_by_port(arrivals: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct admission numbers per port, from mergeable HLL sketches.

    Sketches are built per task and merged, so a hot port costs one small
    sketch per task. With ``lg_k`` 14 the relative error is under 1%, and
    small counts are exact, since the sketch keeps the values themselves
    until it fills.
    """
    sketch = F.hll_sketch_agg(F.col("admnum").cast("string"), lg_k)
    return (arrivals.where(F.col("admnum").isNotNull()).groupBy("port")
            .agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("admissions")))


def stays(arrivals: DataFrame, key: str = "visatype") -> DataFrame:
    """Length of stay in days where both dates are known and depart >= arrive."""
    stay = F.datediff("depdate", "arrdate")
    return arrivals.where(F.col("arrdate").isNotNull() & F.col("depdate").isNotNull()
                          & (F.col("depdate") >= F.col("arrdate"))).select(key, stay.alias("stay"))


def approx_stay_quantiles(arrivals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile stay per admission class, from sketches.

    ``percentile_approx`` keeps a mergeable summary per task; with
    ``accuracy`` 10000 the rank error is at most 0.01% of the class's stays.
    """
    q = F.percentile_approx("stay", [0.5, 0.9, 0.99], accuracy)
    agg = stays(arrivals).groupBy("visatype").agg(_n("stays"), q.alias("q"))
    return agg.select("visatype", "stays", *[F.col("q")[i].cast("int").alias(name)
                                             for i, name in enumerate(["p50", "p90", "p99"])])


def approx_top_airlines(arrivals: DataFrame, share: float = 0.01) -> DataFrame:
    """Carriers with at least ``share`` of the arrivals that have a carrier.

    One scan: arrivals are counted per carrier with partial aggregation; the
    counts (one row per carrier) are checkpointed and the total is their sum,
    so the counts are exact and the arrivals are read once.
    """
    counts = settle(arrivals.where(F.col("airline").isNotNull()).groupBy("airline").agg(_n("arrivals")))
    total = scalar(counts, F.sum("arrivals")) or 0
    return counts.where(F.col("arrivals") >= F.lit(total * share)).select("airline", "arrivals")


def age_band(bir: Column) -> Column:
    years = F.floor(bir)
    return (
        F.when(bir.isNull() | F.isnan(bir) | (bir < 0), "unknown")
        .when(years <= 17, "0-17")
        .when(years <= 29, "18-29")
        .when(years <= 44, "30-44")
        .when(years <= 64, "45-64")
        .otherwise("65+")
    )


def arrival_age_bands(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy(age_band(F.col("bir")).alias("band"), "visa").agg(_n("arrivals"))


def arrivals_by_mode_month(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy(*_year_month("year"), "mode").agg(_n("arrivals"))


def arrivals_per_capita_by_state(arrivals: DataFrame, demographics: DataFrame) -> DataFrame:
    """Arrivals per 100,000 residents of each destination state."""
    cities = demographics.groupBy("city", "state_code").agg(F.max("total_population").alias("tp"))
    pop = cities.groupBy("state_code").agg(F.sum("tp").cast("bigint").alias("population"))
    pop = broadcast_if_bounded(pop.where(F.col("population") > 0))
    per = arrivals.groupBy("addr").agg(_n("arrivals"))
    joined = per.join(pop, per["addr"] == pop["state_code"], "inner")
    return joined.select("addr", "arrivals", "population",
                         (F.col("arrivals") * 100000 / F.col("population")).alias("per_100k"))


def arrivals_by_weekday(arrivals: DataFrame) -> DataFrame:
    """Arrivals per ISO weekday (1 Monday to 7 Sunday) and travel mode.

    The share is of the mode's arrivals with a known date; the window runs
    over the aggregated rows, at most seven per mode.
    """
    dated = arrivals.where(F.col("arrdate").isNotNull())
    counts = dated.groupBy((F.weekday("arrdate") + 1).alias("weekday"), "mode").agg(_n("arrivals"))
    total = F.sum("arrivals").over(Window.partitionBy("mode"))
    return counts.select("weekday", "mode", "arrivals", (F.col("arrivals") / total).alias("share"))


def daily_port_arrivals_rolling(arrivals: DataFrame) -> DataFrame:
    """Daily arrivals per port with the total of that day and the 6 before it."""
    daily = arrivals.where(F.col("arrdate").isNotNull()).groupBy("port", "arrdate").agg(_n("arrivals"))
    w = Window.partitionBy("port").orderBy(F.unix_date("arrdate")).rangeBetween(-6, 0)
    return daily.select("port", "arrdate", "arrivals", F.sum("arrivals").over(w).alias("arrivals_7d"))


def departure_before_arrival(arrivals: DataFrame) -> DataFrame:
    kept = arrivals.where(F.col("depdate") < F.col("arrdate"))
    return kept.select("cicid", "port", "arrdate", "depdate",
                       F.datediff("arrdate", "depdate").alias("days_early"))


def distinct_temperature_countries(temperatures_raw: DataFrame) -> DataFrame:
    return temperatures_raw.select(F.col("Country").alias("country")).distinct()


def duplicate_arrival_report(raw: DataFrame) -> DataFrame:
    """Exact repeats and record ids delivered with different content, in one row.

    Rows are first reduced to distinct rows with their number of copies
    (copies of a row are combined inside each task), then to one row per
    record id, then to the single summary row.
    """
    copies = raw.groupBy(*raw.columns).agg(_n("copies"))
    per_id = copies.groupBy("cicid").agg(F.sum("copies").alias("rows"), _n("versions"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return per_id.agg(
        total("rows").alias("total_rows"),
        total("versions").alias("distinct_rows"),
        total(F.col("rows") - F.col("versions")).alias("repeat_rows"),
        F.count_if(F.col("versions") >= 2).cast("bigint").alias("conflicting_ids"),
        total(F.when(F.col("versions") >= 2, F.col("versions"))).alias("conflicting_rows"),
    )


def flights_per_airline_month(arrivals: DataFrame) -> DataFrame:
    """Distinct flights (flight number and day, not 'LAND') and arrivals per carrier and month.

    Two aggregates instead of a distinct count: first per flight and day,
    then per carrier and month.
    """
    kept = arrivals.where(F.col("airline").isNotNull())
    per_flight = kept.groupBy("airline", *_year_month("year"), "fltno", "arrdate").agg(_n("n"))
    is_flight = F.col("fltno").isNotNull() & (F.col("fltno") != "LAND")
    return per_flight.groupBy("airline", "year", "month").agg(
        F.count_if(is_flight).cast("bigint").alias("flights"),
        F.sum("n").cast("bigint").alias("arrivals"),
    )


def gender_mix_by_visa(arrivals: DataFrame) -> DataFrame:
    g = F.col("gender")
    return arrivals.groupBy("visatype").agg(
        F.count_if(g == "M").cast("bigint").alias("male"),
        F.count_if(g == "F").cast("bigint").alias("female"),
        F.count_if(g.isNotNull() & (g != "M") & (g != "F")).cast("bigint").alias("other"),
        F.count_if(g.isNull()).cast("bigint").alias("unknown"),
    )


def late_filing_report(arrivals: DataFrame, days: int = 30) -> DataFrame:
    """Per arrival month: records filed more than ``days`` days after arrival."""
    filed = parse_yyyymmdd(F.col("dtadfile"))
    kept = arrivals.where(F.col("arrdate").isNotNull()).select("arrdate", filed.alias("filed"))
    agg = kept.groupBy(*_year_month("arrdate", from_date=True)).agg(
        _n("arrivals"),
        F.count_if(F.datediff("filed", "arrdate") > days).cast("bigint").alias("late"),
        F.count_if(F.col("filed").isNull()).cast("bigint").alias("unknown"),
    )
    return agg.withColumn("late_share", F.col("late") / F.col("arrivals"))


def overstay_report(arrivals: DataFrame) -> DataFrame:
    """Per admission class: travellers who left after their admitted-until date."""
    limit = parse_mmddyyyy(F.col("dtaddto"))
    kept = arrivals.select("visatype", "depdate", limit.alias("limit")).where(F.col("limit").isNotNull())
    agg = kept.groupBy("visatype").agg(
        _n("with_limit"),
        F.count_if(F.col("depdate") > F.col("limit")).cast("bigint").alias("overstays"),
    )
    return agg.withColumn("overstay_share", F.col("overstays") / F.col("with_limit"))


def port_month_over_month(arrivals: DataFrame) -> DataFrame:
    """Monthly arrivals per port with the change from the previous calendar month.

    The previous month is found by joining the monthly counts to themselves
    on a month number, so gaps count as 0; the first month of the data's
    span, arrivals without a port included, has no previous month (NULL). The
    monthly counts (one row per port and month) are checkpointed, and the
    first month is read from them.
    """
    monthly = settle(arrivals.groupBy("port", *_year_month("year")).agg(_n("arrivals"))
                     .withColumn("_m", F.col("year") * 12 + F.col("month") - 1))
    prev = monthly.select(F.col("port").alias("_p"), (F.col("_m") + 1).alias("_pm"),
                          F.col("arrivals").alias("_prev"))
    first = scalar(monthly, F.min("_m"))
    monthly = monthly.where(F.col("port").isNotNull())
    joined = monthly.join(prev, (monthly["port"] == prev["_p"]) & (monthly["_m"] == prev["_pm"]), "left")
    prev_arrivals = F.when(F.col("_m") == F.lit(first), F.lit(None)).otherwise(
        F.coalesce(F.col("_prev"), F.lit(0))).cast("bigint")
    out = joined.select("port", "year", "month", "arrivals", prev_arrivals.alias("prev_arrivals"))
    change = F.when(F.col("prev_arrivals") > 0,
                    (F.col("arrivals") - F.col("prev_arrivals")) / F.col("prev_arrivals"))
    return out.withColumn("change_share", change)


def peak_month_by_citizenship(arrivals: DataFrame) -> DataFrame:
    """Per citizenship country, the year and month with the most arrivals.

    Counted per (country, month) with partial aggregation, then reduced to
    one row per country with ``min_by`` over (negated count, year, month),
    so the earliest month wins a tie and no window sorts a country.
    """
    ym = _year_month("year")
    monthly = (arrivals.where(F.col("cit").isNotNull()).select("cit", *ym)
               .where(F.col("year").isNotNull() & F.col("month").isNotNull())
               .groupBy("cit", "year", "month").agg(_n("n")))
    order = F.struct(-F.col("n"), F.col("year"), F.col("month"))
    peak = F.min_by(F.struct("year", "month", "n"), order)
    agg = monthly.groupBy("cit").agg(F.sum("n").cast("bigint").alias("arrivals"), peak.alias("_p"))
    return agg.select("cit", "arrivals", F.col("_p.year").alias("peak_year"), F.col("_p.month").alias("peak_month"),
                      F.col("_p.n").alias("peak_arrivals"), (F.col("_p.n") / F.col("arrivals")).alias("peak_share"))


def residence_differs_from_citizenship(arrivals: DataFrame) -> DataFrame:
    agg = arrivals.where(F.col("cit").isNotNull()).groupBy("cit").agg(
        _n("arrivals"),
        F.count_if(F.col("res").isNotNull() & (F.col("res") != F.col("cit"))).cast("bigint").alias("differing"),
    )
    return agg.withColumn("differing_share", F.col("differing") / F.col("arrivals"))


def stay_length_by_visa(arrivals: DataFrame) -> DataFrame:
    """Stay statistics per admission class; the median interpolates.

    Stays are whole days in a small range, so the exact median's per-group
    value counts stay small however many arrivals there are.
    """
    return stays(arrivals).groupBy("visatype").agg(
        _n("stays"),
        F.avg("stay").alias("mean_days"),
        F.percentile("stay", 0.5).alias("median_days"),
        F.max("stay").cast("int").alias("max_days"),
    )


def stay_band(arrdate: Column, depdate: Column) -> Column:
    """Length-of-stay band in days; 'unknown' without a departure on or after arrival."""
    days = F.datediff(depdate, arrdate)
    return (
        F.when(arrdate.isNull() | depdate.isNull() | (days < 0), "unknown")
        .when(days <= 3, "0-3")
        .when(days <= 7, "4-7")
        .when(days <= 14, "8-14")
        .when(days <= 30, "15-30")
        .when(days <= 90, "31-90")
        .when(days <= 180, "91-180")
        .otherwise("181+")
    )


def stay_length_bands(arrivals: DataFrame) -> DataFrame:
    """Arrivals per length-of-stay band and purpose category."""
    band = stay_band(F.col("arrdate"), F.col("depdate")).alias("band")
    return arrivals.groupBy(band, "visa").agg(_n("arrivals"))


def stay_quantiles_by_citizenship(arrivals: DataFrame) -> DataFrame:
    """Exact median and 90th percentile stay per citizenship country.

    Stays are whole days in a bounded range, so each group's value counts
    (the buffer of the exact percentile) stay small however many arrivals a
    country has, and they are combined inside each task before the shuffle.
    """
    kept = stays(arrivals, "cit").where(F.col("cit").isNotNull())
    q = F.percentile("stay", [0.5, 0.9])
    agg = kept.groupBy("cit").agg(_n("stays"), q.alias("_q"), F.max("stay").cast("int").alias("max_days"))
    return agg.select("cit", "stays", F.col("_q")[0].alias("median_days"), F.col("_q")[1].alias("p90_days"),
                      "max_days")


def top_ports_per_month(arrivals: DataFrame, k: int = 3) -> DataFrame:
    counts = arrivals.where(F.col("port").isNotNull()).groupBy(*_year_month("year"), "port").agg(_n("arrivals"))
    w = Window.partitionBy("year", "month").orderBy(F.col("arrivals").desc(), F.col("port").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("year", "month", "rank", "port", "arrivals")


def visa_purpose_conflicts(arrivals: DataFrame) -> DataFrame:
    """Per admission class, its main purpose category and the arrivals that carry another.

    The main category is the one most of the class's arrivals carry, the
    lowest on a tie. Counts per (class, category) are combined inside each
    task; the second aggregate sees at most a few rows per class.
    """
    counts = (arrivals.where(F.col("visatype").isNotNull() & F.col("visa").isNotNull())
              .groupBy("visatype", "visa").agg(_n("n")))
    main = F.min_by(F.struct("visa", "n"), F.struct(-F.col("n"), F.col("visa")))
    agg = counts.groupBy("visatype").agg(F.sum("n").cast("bigint").alias("arrivals"), main.alias("_m"))
    conflicting = (F.col("arrivals") - F.col("_m.n")).cast("bigint")
    return agg.select("visatype", "arrivals", F.col("_m.visa").alias("main_visa"),
                      conflicting.alias("conflicting"), (conflicting / F.col("arrivals")).alias("conflict_share"))


def state_purpose_mix(arrivals: DataFrame) -> DataFrame:
    """Per destination state, arrivals of each purpose category and their shares.

    One aggregate with a conditional count per category, so a state holding
    a quarter of all arrivals is combined inside each task.
    """
    cats = {"business": 1.0, "pleasure": 2.0, "student": 3.0}
    agg = arrivals.where(F.col("addr").isNotNull()).groupBy("addr").agg(
        _n("arrivals"), *[F.count_if(F.col("visa") == v).cast("bigint").alias(k) for k, v in cats.items()])
    return agg.select("addr", "arrivals", *cats,
                      *[(F.col(k) / F.col("arrivals")).alias(f"{k}_share") for k in cats])


def state_population_summary(demographics: DataFrame) -> DataFrame:
    """Population figures per state, each city counted once with its largest figures."""
    cities = demographics.groupBy("city", "state_code").agg(
        F.max("total_population").alias("total_population"),
        F.max("foreign_born").alias("foreign_born"),
        F.max("num_veterans").alias("num_veterans"),
    )
    return cities.groupBy("state_code").agg(
        _n("cities"),
        F.sum("total_population").cast("bigint").alias("total_population"),
        F.sum("foreign_born").cast("bigint").alias("foreign_born"),
        F.sum("num_veterans").cast("bigint").alias("num_veterans"),
    )


def city_race_shares(demographics: DataFrame) -> DataFrame:
    """Share of each race in each city's population; exact repeats counted once."""
    rows = demographics.drop("id").distinct() if "id" in demographics.columns else demographics.distinct()
    per_race = rows.groupBy("city", "state_code", "race").agg(F.max("count").alias("count"))
    per_city = rows.groupBy("city", "state_code").agg(F.max("total_population").alias("total_population"))
    joined = per_race.join(per_city, ["city", "state_code"], "left")
    share = F.when(F.col("total_population") != 0, F.col("count") / F.col("total_population"))
    return joined.select("city", "state_code", "race", "count", "total_population", share.alias("share"))


def temperature_readings(temperature: DataFrame) -> DataFrame:
    return temperature.where(F.col("timestamp").isNotNull() & F.col("average_temperature").isNotNull())


def temperature_monthly_climatology(temperature: DataFrame) -> DataFrame:
    return temperature_readings(temperature).groupBy("city", F.month("timestamp").alias("month")).agg(
        F.avg("average_temperature").alias("mean_temperature"), _n("observations"))


def temperature_yearly_trend(temperature: DataFrame) -> DataFrame:
    """Yearly mean per city, for years whose readings cover all 12 months."""
    agg = temperature_readings(temperature).groupBy("city", F.year("timestamp").alias("year")).agg(
        F.avg("average_temperature").alias("mean_temperature"), _n("observations"),
        F.count_distinct(F.month("timestamp")).alias("_months"))
    return agg.where(F.col("_months") == 12).drop("_months")


def latest_filing_per_record(arrivals: DataFrame) -> DataFrame:
    """One row per record id: the latest filing wins; repeated rows change nothing."""
    # The whole number is worked out again after the deal, which is cheaper than moving it with every row.
    dealt = arrivals.repartition(F.floor("cicid")).withColumn("whole_id", F.floor("cicid"))
    return first_in_filing_order(dealt, "whole_id", "cicid").drop("whole_id")


def first_in_filing_order(dealt: DataFrame, *keys: str) -> DataFrame:
    """The latest filing of each key, from rows that were dealt by ``keys``.

    Latest ``dtadfile`` (as text, NULL oldest), then latest ``depdate`` (NULL
    oldest), then the row with the smallest values column by column (NULLs
    first). Most ids have one filing, so rows are sorted once, after they
    were dealt, and not in the tasks that read them. Deal by whole numbers:
    Spark would deal floating-point keys once more.
    """
    values = [F.col(c).asc_nulls_first() for c in dealt.columns if c not in keys]
    order = [F.col("dtadfile").desc_nulls_last(), F.col("depdate").desc_nulls_last(), *values]
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return dealt.withColumn("_place", place).where(F.col("_place") == 1).drop("_place")
