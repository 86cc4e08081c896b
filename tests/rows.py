"""Hand-built arrival rows."""

from portolan.plans import staging
from portolan.specs import RAW_ARRIVAL_COLUMNS

RAW_SCHEMA = ", ".join(f"`{c}` {t}" for c, t in RAW_ARRIVAL_COLUMNS)


def raw_arrival(**values):
    row = {c: None for c, _ in RAW_ARRIVAL_COLUMNS}
    row.update({"cicid": 1.0, "i94yr": 2016.0, "i94mon": 4.0, "i94cit": 101.0, "count": 1.0,
                "i94visa": 2.0, "admnum": 5.0, "arrdate": 20545.0, "visatype": "B2"})
    row.update(values)
    return tuple(row[c] for c, _ in RAW_ARRIVAL_COLUMNS)


def staged(spark, rows):
    return staging.build_arrivals(spark.createDataFrame(rows, RAW_SCHEMA))
