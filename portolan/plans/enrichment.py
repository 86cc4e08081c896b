"""Lookups that add labels, places, temperatures and populations to a table.

Every lookup side is first reduced to at most one row per join key, so a
left join never changes the row count of the table it enriches. Lookup
sides are code lists, ports, airports and per-city aggregates: their size is
checked before they are broadcast, so the large arrival fact is never
shuffled for a lookup. Raw temperature or demographic rows, which repeat a
city many times, are aggregated to one row per city before they meet
anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions import integer_text, parse_mmddyyyy, parse_yyyymmdd
from portolan.operators.relational import broadcast_if_bounded, lookup_join, one_row_per_key
from portolan.plans.analyses import first_port_row
from portolan.plans.codebook import (
    COUNTRY_FORMAT,
    MODE_FORMAT,
    OTHER_STATE,
    PORT_FORMAT,
    STATE_FORMAT,
    VISA_LABELS,
    classify_entries,
)

#: Airport types from largest to smallest; any other type comes last.
AIRPORT_SIZES = ("large_airport", "medium_airport", "small_airport")


def code_labels(code_book: DataFrame, fmt: str, name: str) -> DataFrame:
    """``(code, name)`` for one code list of a current code book."""
    return code_book.where(F.col("format") == fmt).select("code", F.col("label").alias(name))


def visa_label(c) -> F.Column:
    """Label of a purpose category; NULL for codes outside the list."""
    expr = None
    for code, label in VISA_LABELS.items():
        expr = (F.when(c == code, label) if expr is None else expr.when(c == code, label))
    return expr


def decode_arrival_codes(arrivals: DataFrame, code_book: DataFrame) -> DataFrame:
    """Add ``cit_label``, ``res_label``, ``mode_label``, ``addr_label``, ``visa_label``.

    Numeric codes match the integer text of their value (582.0 matches
    '582'); ``addr`` matches exactly. No match gives NULL.
    """
    out = arrivals.withColumns({
        "_cit": integer_text("cit"), "_res": integer_text("res"), "_mode": integer_text("mode"),
    })
    countries = code_labels(code_book, COUNTRY_FORMAT, "label")
    out = lookup_join(out, countries.withColumnRenamed("label", "cit_label"), "_cit", "code")
    out = lookup_join(out, countries.withColumnRenamed("label", "res_label"), "_res", "code")
    out = lookup_join(out, code_labels(code_book, MODE_FORMAT, "mode_label"), "_mode", "code")
    out = lookup_join(out, code_labels(code_book, STATE_FORMAT, "addr_label"), "addr", "code")
    out = out.withColumn("visa_label", visa_label(F.col("visa")))
    return out.select(*arrivals.columns, "cit_label", "res_label", "mode_label", "addr_label",
                      "visa_label")


def valid_states(code_book: DataFrame) -> DataFrame:
    """State codes of the current state list, without the catch-all."""
    return (code_book.where((F.col("format") == STATE_FORMAT) & (F.col("code") != OTHER_STATE))
            .select(F.col("code").alias("state")).distinct())


def bucket_unknown_states(arrivals: DataFrame, code_book: DataFrame) -> DataFrame:
    """Per distinct ``addr``: the code itself if valid, NULL if NULL, else '99'.

    Arrivals are counted per ``addr`` first; only that small aggregate meets
    the state list.
    """
    per_addr = arrivals.groupBy("addr").agg(F.count(F.lit(1)).alias("arrivals"))
    states = broadcast_if_bounded(valid_states(code_book))
    joined = per_addr.join(states, per_addr["addr"] == states["state"], "left")
    bucket = (F.when(F.col("addr").isNull(), F.lit(None).cast("string"))
              .when(F.col("state").isNotNull(), F.col("addr"))
              .otherwise(F.lit(OTHER_STATE)))
    return joined.select("addr", bucket.alias("state_bucket"), "arrivals")


def top_citizenship_countries(arrivals: DataFrame, code_book: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` citizenship countries with the most arrivals, ranked, with labels."""
    counts = arrivals.where(F.col("cit").isNotNull()).groupBy("cit").agg(
        F.count(F.lit(1)).alias("arrivals"))
    top = counts.orderBy(F.col("arrivals").desc(), F.col("cit").asc()).limit(k)
    order = Window.orderBy(F.col("arrivals").desc(), F.col("cit").asc())
    ranked = top.withColumns({
        "rank": F.row_number().over(order).cast("int"), "_code": integer_text("cit"),
    })
    countries = code_labels(code_book, COUNTRY_FORMAT, "country")
    out = ranked.join(broadcast_if_bounded(countries), ranked["_code"] == countries["code"], "left")
    return out.select("rank", "cit", "country", F.col("arrivals").cast("bigint")).orderBy("rank")


def quarantine_reasons(arrivals: DataFrame, ports: DataFrame, code_book: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed rule, or NULL for an accepted row.

    Rules in order: unknown_port, no_arrival_date, departure_before_arrival,
    unknown_state (a non-NULL ``addr`` outside the state list, '99' included
    as a listed code).
    """
    port_codes = ports.select(F.col("port_code").alias("_port")).distinct()
    state_codes = (code_book.where(F.col("format") == STATE_FORMAT)
                   .select(F.col("code").alias("_state")).distinct())
    out = arrivals.join(broadcast_if_bounded(port_codes), arrivals["port"] == F.col("_port"), "left")
    out = out.join(broadcast_if_bounded(state_codes), out["addr"] == F.col("_state"), "left")
    reason = (
        F.when(F.col("port").isNull() | F.col("_port").isNull(), "unknown_port")
        .when(F.col("arrdate").isNull(), "no_arrival_date")
        .when(F.col("depdate") < F.col("arrdate"), "departure_before_arrival")
        .when(F.col("addr").isNotNull() & F.col("_state").isNull(), "unknown_state")
    )
    return out.select(*arrivals.columns, reason.alias("reason"))


def state_populations(demographics: DataFrame) -> DataFrame:
    """Population per state: each (city, state_code) once, with its largest total."""
    cities = demographics.groupBy("city", "state_code").agg(
        F.max("total_population").alias("total_population"))
    return cities.groupBy("state_code").agg(
        F.sum("total_population").cast("bigint").alias("state_population"))


def enrich_arrivals(arrivals: DataFrame, ports: DataFrame, code_book: DataFrame,
                    demographics: DataFrame) -> DataFrame:
    """Arrivals with port place, citizenship label and destination state population.

    Ports: lowest id per code. Citizenship: the country label of ``cit``.
    Population: the state's cities, each counted once. The row count never changes.
    """
    places = first_port_row(ports, ("port_city", "port_state"))
    out = lookup_join(arrivals, places, "port", "port_code")
    out = out.withColumn("_cit", integer_text("cit"))
    out = lookup_join(out, code_labels(code_book, COUNTRY_FORMAT, "citizenship"), "_cit", "code")
    out = lookup_join(out, state_populations(demographics), "addr", "state_code")
    return out.select(*arrivals.columns, "port_city", "port_state", "citizenship", "state_population")


def airport_per_code(airports: DataFrame) -> DataFrame:
    """One airport per IATA code: the lowest ident."""
    return one_row_per_key(airports, ["iata_code"], "ident", ["ident", "name", "municipality"]).select(
        "iata_code",
        F.col("ident").alias("airport_ident"),
        F.col("name").alias("airport_name"),
        F.col("municipality").alias("airport_municipality"),
    )


def attach_airport(df: DataFrame, key: str, airports: DataFrame) -> DataFrame:
    """Add the airport whose IATA code equals ``key`` exactly (lowest ident wins)."""
    return lookup_join(df, airport_per_code(airports), key, "iata_code").select(
        *df.columns, "airport_ident", "airport_name", "airport_municipality")


def mean_temperature_by_city(temperature: DataFrame) -> DataFrame:
    """Long-run mean temperature per exact city text; NULL readings ignored."""
    return temperature.groupBy("city").agg(F.avg("average_temperature").alias("mean_temperature"))


def attach_mean_temperature(df: DataFrame, key: str, temperature: DataFrame) -> DataFrame:
    """Add the long-run mean temperature of the city named by ``key``."""
    return lookup_join(df, mean_temperature_by_city(temperature), key, "city").select(
        *df.columns, "mean_temperature")


def attach_airport_count(demographics: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the number of airports whose municipality equals the city; 0 if none."""
    counts = airports.groupBy(F.col("municipality").alias("city")).agg(
        F.count(F.lit(1)).alias("airport_count"))
    out = lookup_join(demographics, counts, "city", "city")
    return out.withColumn("airport_count", F.coalesce(F.col("airport_count"), F.lit(0)).cast("bigint"))


def arrivals_vs_destination_temperature(arrivals: DataFrame, ports: DataFrame,
                                        temperature: DataFrame) -> DataFrame:
    """Monthly arrivals per port beside the port city's mean for that calendar month.

    ``(port, month, arrivals, port_city, mean_temperature)``; the arrivals are
    counted per (port, month) before anything is joined.
    """
    monthly = arrivals.groupBy("port", F.col("month").try_cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("arrivals"))
    places = first_port_row(ports, ("port_city",))
    out = lookup_join(monthly, places, "port", "port_code")
    climate = temperature.groupBy("city", F.month("timestamp").alias("cal_month")).agg(
        F.avg("average_temperature").alias("mean_temperature"))
    out = lookup_join(out, climate, ["port_city", "month"], ["city", "cal_month"])
    return out.select("port", "month", "arrivals", "port_city", "mean_temperature")


def arrivals_by_citizenship_and_port(arrivals: DataFrame, ports: DataFrame,
                                     code_book: DataFrame) -> DataFrame:
    """Origin-destination flows: arrivals per citizenship country and port of entry.

    Counted per (cit, port) first, so the labels are joined to one row per
    pair: the country label of ``cit`` and the city of the port (lowest id
    per code). NULL codes are groups of their own.
    """
    flows = arrivals.groupBy("cit", "port").agg(F.count(F.lit(1)).alias("arrivals"))
    flows = flows.withColumn("_code", integer_text("cit"))
    out = lookup_join(flows, code_labels(code_book, COUNTRY_FORMAT, "country"), "_code", "code")
    places = first_port_row(ports, ("port_city",))
    out = lookup_join(out, places, "port", "port_code")
    return out.select("cit", "country", "port", "port_city", "arrivals")


def port_airport_orphans(ports: DataFrame, airports: DataFrame) -> DataFrame:
    """Ports whose code matches no airport, and coded airports whose code matches no port.

    ``(kind, code, ident, place)``: kind is ``port_without_airport`` (ident
    NULL, place the port city) or ``airport_without_port`` (place the
    municipality). Codes compare as exact text. Each side meets only the
    distinct codes of the other, through a size-checked broadcast.
    """
    airport_codes = airports.select(F.col("iata_code").alias("_code")).distinct()
    port_codes = ports.select(F.col("port_code").alias("_code")).distinct()
    lonely_ports = ports.join(broadcast_if_bounded(airport_codes), ports["port_code"] == F.col("_code"),
                              "left_anti")
    lonely_airports = airports.join(broadcast_if_bounded(port_codes), airports["iata_code"] == F.col("_code"),
                                    "left_anti")
    return lonely_ports.select(
        F.lit("port_without_airport").alias("kind"), F.col("port_code").alias("code"),
        F.lit(None).cast("string").alias("ident"), F.col("port_city").alias("place"),
    ).unionByName(lonely_airports.select(
        F.lit("airport_without_port").alias("kind"), F.col("iata_code").alias("code"),
        F.col("ident"), F.col("municipality").alias("place"),
    ))


def conform_arrivals(current: DataFrame, code_book: DataFrame) -> DataFrame:
    """Current arrival records with repaired codes and parsed dates, one row each.

    A code counts only if the code book lists it with a valid label. Ports and
    states are compared in upper case without surrounding blanks. An unlisted
    port or country becomes NULL, an unlisted state the catch-all code. A
    departure before the arrival and an impossible age become NULL.
    """
    valid = classify_entries(code_book).where(F.col("status") == "valid")
    listed = lambda fmt: valid.where(F.col("format") == fmt).select("code", F.col("code").alias("ok")).distinct()
    tidy = lambda c: F.upper(F.btrim(F.col(c)))
    out = current.withColumns({"_port": tidy("port"), "_addr": tidy("addr"), "_cit": integer_text("cit"), "_res": integer_text("res")})
    for key, fmt in (("_port", PORT_FORMAT), ("_addr", STATE_FORMAT), ("_cit", COUNTRY_FORMAT), ("_res", COUNTRY_FORMAT)):
        out = lookup_join(out, listed(fmt).withColumnRenamed("ok", f"{key}_ok"), key, "code")
    depdate = F.when(F.col("arrdate").isNull() | (F.col("depdate") >= F.col("arrdate")), F.col("depdate"))
    return out.select(
        "cicid", F.col("_port_ok").alias("port"),
        F.when(F.col("addr").isNotNull(), F.coalesce("_addr_ok", F.lit(OTHER_STATE))).alias("addr"),
        F.when(F.col("_cit_ok").isNotNull(), F.col("cit")).alias("cit"), F.when(F.col("_res_ok").isNotNull(), F.col("res")).alias("res"),
        "arrdate", depdate.alias("depdate"), F.datediff(depdate, "arrdate").alias("stay_days"),
        F.when(~F.isnan("bir") & (F.col("bir") >= 0), F.col("bir")).alias("age"),
        parse_yyyymmdd("dtadfile").alias("filed_on"), parse_mmddyyyy("dtaddto").alias("admitted_until"), "visa", "visatype")


def _place_name(c: Column) -> Column:
    """A place name as it is compared: lower case, no surrounding blanks, doubled apostrophes as one."""
    return F.lower(F.btrim(F.replace(c, F.lit("''"), F.lit("'"))))


def port_airport_crosswalk(ports: DataFrame, airports: DataFrame) -> DataFrame:
    """Each port with the airports of its city and state, since the two code systems differ.

    ``ports`` are staged ports, ``airports`` raw rows. Airports are reduced to
    one row per place before the join: how many are open there, and the
    largest of them, the lowest ident among equals.
    """
    size = F.coalesce(F.array_position(F.lit(list(AIRPORT_SIZES)), F.col("type")), F.lit(0))
    rank = F.when(size == 0, len(AIRPORT_SIZES) + 1).otherwise(size)
    open_ones = airports.where((F.col("type") != "closed") & F.col("iso_region").startswith("US-") & F.col("municipality").isNotNull())
    places = open_ones.groupBy(_place_name(F.col("municipality")).alias("city"), _place_name(F.substring("iso_region", 4, 100)).alias("state")).agg(
        F.count(F.lit(1)).alias("airports"), F.min_by(F.struct("ident", "iata_code"), F.struct(rank, "ident")).alias("best"))
    bare_state = F.regexp_replace("port_state", r"\s*\([^()]*\)\s*$", "")
    placed = ports.withColumns({"_city": _place_name(F.col("port_city")), "_state": _place_name(bare_state)})
    return lookup_join(placed, places, ["_city", "_state"], ["city", "state"]).select(
        "id", "port_code", F.coalesce("airports", F.lit(0)).cast("bigint").alias("airports"),
        F.col("best.ident").alias("airport_ident"), F.col("best.iata_code").alias("airport_iata_code"))
