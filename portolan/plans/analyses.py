"""Analyses over the staged tables: destinations, seasonality and population.

Every arrival-side aggregate is computed before any join. Counting by port
first lets the partial aggregate collapse a hot port inside each task, and
what is then joined to the port dimension is one row per port, not one row
per arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.operators.relational import broadcast_if_bounded, one_row_per_key


def _count(name: str = "n") -> Column:
    return F.count(F.lit(1)).alias(name)


def port_cities(ports: DataFrame) -> DataFrame:
    """Every (port_code, port_city) row of the port dimension."""
    return ports.select("port_code", "port_city")


def port_row_order(ports: DataFrame) -> Column:
    """What orders a port code's rows: ``id``, or the file row index with NULLs first.

    Both give the same order, since ``id`` numbers rows by code and then by
    file row index, NULLs first.
    """
    if "id" in ports.columns:
        return F.col("id")
    return F.struct(F.col("file_row").isNotNull().alias("known"), F.col("file_row").alias("row"))


def first_port_row(ports: DataFrame, cols: tuple[str, ...] = ("port_city", "port_state")) -> DataFrame:
    """One row per port code: the one with the lowest id (the lowest file row)."""
    return one_row_per_key(ports, ["port_code"], port_row_order(ports), list(cols))


def busiest_ports(arrivals: DataFrame, ports: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` ports with the most arrivals, with their city.

    Each arrival joins every port row with its code (an unknown port keeps a
    NULL city); groups are (port, city). Ties go to the lower port, then the
    lower city, NULLs last. Result: ``(port_of_entry, city, number_of_tourists)``.
    """
    per_port = arrivals.groupBy("port").agg(_count())
    cities = broadcast_if_bounded(port_cities(ports))
    joined = per_port.join(cities, per_port["port"] == cities["port_code"], "left")
    grouped = joined.groupBy("port", "port_city").agg(F.sum("n").alias("number_of_tourists"))
    return (
        grouped.orderBy(
            F.col("number_of_tourists").desc(),
            F.col("port").asc_nulls_last(),
            F.col("port_city").asc_nulls_last(),
        )
        .limit(k)
        .select(
            F.col("port").alias("port_of_entry"),
            F.col("port_city").alias("city"),
            F.col("number_of_tourists").cast("bigint"),
        )
    )


def busiest_ports_for_class(arrivals: DataFrame, ports: DataFrame, visatype: str = "F1",
                            k: int = 5) -> DataFrame:
    """``busiest_ports`` over arrivals of one admission class (exact text)."""
    return busiest_ports(arrivals.where(F.col("visatype") == visatype), ports, k)


def busiest_ports_for_purpose(arrivals: DataFrame, ports: DataFrame, visa: float = 1.0,
                              k: int = 5) -> DataFrame:
    """``busiest_ports`` over arrivals of one purpose category (1 is business)."""
    return busiest_ports(arrivals.where(F.col("visa") == visa), ports, k)


def state_arrivals_vs_foreign_born(arrivals: DataFrame, demographics: DataFrame) -> DataFrame:
    """Arrivals per destination state beside the mean foreign-born figure.

    Demographic rows are averaged and summed per state as they are (race
    rows and repeats all weigh in); only states whose sum exceeds their mean
    are kept, which drops unmatched states, states with one non-NULL value
    and zero totals. Listed by arrivals, most first.
    """
    tourists = arrivals.groupBy("addr").agg(_count("num_tourists"))
    demo = demographics.groupBy("state_code").agg(
        F.avg("foreign_born").alias("avg_foreign_born"),
        F.sum("foreign_born").alias("sum_foreign_born"),
    )
    demo = broadcast_if_bounded(demo)
    joined = tourists.join(demo, tourists["addr"] == demo["state_code"], "left")
    return (
        joined.where(F.col("sum_foreign_born") > F.col("avg_foreign_born"))
        .select("addr", F.col("num_tourists").cast("bigint"), "avg_foreign_born")
        .orderBy(F.col("num_tourists").desc(), F.col("addr").asc_nulls_last())
    )


def arrival_seasonality(arrivals: DataFrame) -> DataFrame:
    """Arrivals per year and month with each month's share of its year."""
    monthly = arrivals.groupBy(
        F.col("year").try_cast("int").alias("year"), F.col("month").try_cast("int").alias("month")
    ).agg(_count("arrivals"))
    year_total = F.sum("arrivals").over(Window.partitionBy("year"))
    return monthly.select("year", "month", "arrivals", (F.col("arrivals") / year_total).alias("share"))


def busiest_cities(arrivals: DataFrame, ports: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` destination cities with the most arrivals, merging a city's ports.

    Arrivals without a port match are left out; a code with several port
    rows uses the lowest id. Groups are (city, state) as staged.
    """
    per_port = arrivals.groupBy("port").agg(_count())
    places = broadcast_if_bounded(first_port_row(ports))
    joined = per_port.join(places, per_port["port"] == places["port_code"], "inner")
    grouped = joined.groupBy("port_city", "port_state").agg(F.sum("n").alias("arrivals"))
    return (
        grouped.orderBy(
            F.col("arrivals").desc(),
            F.col("port_city").asc_nulls_last(),
            F.col("port_state").asc_nulls_last(),
        )
        .limit(k)
        .select(
            F.col("port_city").alias("city"),
            F.col("port_state").alias("state"),
            F.col("arrivals").cast("bigint"),
        )
    )


def city_arrivals_vs_foreign_born(arrivals: DataFrame, ports: DataFrame,
                                  demographics: DataFrame) -> DataFrame:
    """Arrivals per destination city beside the city's foreign-born population.

    Both sides are reduced to one row per (city, state) before they meet:
    arrivals through the port dimension (lowest id per code, trimmed city and
    state), demographics by taking the largest foreign-born figure, since
    race rows repeat the city figure.
    """
    per_port = arrivals.groupBy("port").agg(_count())
    places = broadcast_if_bounded(first_port_row(ports))
    by_city = (
        per_port.join(places, per_port["port"] == places["port_code"], "inner")
        .groupBy(F.trim("port_city").alias("city"), F.trim("port_state").alias("state_code"))
        .agg(F.sum("n").cast("bigint").alias("arrivals"))
    )
    foreign = demographics.groupBy("city", "state_code").agg(
        F.max("foreign_born").alias("foreign_born")
    )
    return by_city.join(foreign, ["city", "state_code"], "inner").select(
        "city", "state_code", "arrivals", "foreign_born"
    )


#: Purpose categories whose arrivals are related to a state's population; None is all of them.
PURPOSES = {"all": None, "business": 1.0, "pleasure": 2.0, "student": 3.0}


def _correlation(a: str, b: str) -> Column:
    """Pearson correlation; NULL with fewer than two rows or a constant side."""
    varied = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    found = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), found)))


def _mean_rank(value: str) -> Column:
    """Rank within the purpose; equal values share the mean of their ranks."""
    ties = F.count(F.lit(1)).over(Window.partitionBy("purpose", value))
    return F.rank().over(Window.partitionBy("purpose").orderBy(value)) + (ties - 1) / 2


def foreign_born_relationship(arrivals: DataFrame, states: DataFrame) -> DataFrame:
    """Whether states with more foreign-born residents draw more visitors, per purpose.

    ``states`` has population figures per ``state_code``; those without
    residents or a foreign-born figure are left out. Returns one row per
    purpose with correlations over the states: of counts, of their ranks and
    of shares in the population. Arrivals are counted per state and purpose
    first, so ranks are taken over one row per state.
    """
    counts = arrivals.groupBy("addr").agg(*[
        F.count(F.lit(1) if visa is None else F.when(F.col("visa") == visa, 1)).alias(name) for name, visa in PURPOSES.items()])
    known = states.where((F.col("total_population") > 0) & F.col("foreign_born").isNotNull())
    joined = known.join(counts, F.col("state_code") == F.col("addr"), "left")
    each = joined.select("total_population", "foreign_born", F.inline(F.array(*[
        F.struct(F.lit(name).alias("purpose"), F.coalesce(name, F.lit(0)).alias("arrivals")) for name in PURPOSES])))
    ranked = each.withColumns({
        "arrivals_rank": _mean_rank("arrivals"), "foreign_rank": _mean_rank("foreign_born"),
        "arrivals_share": F.col("arrivals") / F.col("total_population"), "foreign_share": F.col("foreign_born") / F.col("total_population")})
    found = ranked.groupBy("purpose").agg(
        _count("states"), F.sum("arrivals").alias("arrivals"), _correlation("arrivals", "foreign_born").alias("count_correlation"),
        _correlation("arrivals_rank", "foreign_rank").alias("rank_correlation"),
        _correlation("arrivals_share", "foreign_share").alias("share_correlation"))
    purposes = arrivals.sparkSession.createDataFrame([(name,) for name in PURPOSES], "purpose string")
    none = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return purposes.join(found, "purpose", "left").select(
        "purpose", none("states"), none("arrivals"), "count_correlation", "rank_correlation", "share_correlation")
