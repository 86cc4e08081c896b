import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from portolan.operators.relational import identity_id, one_row_per_key
from portolan.plans.profiling import exact_quantiles
from portolan.plans.reports import latest_filing_per_record
from portolan.specs import IMMIGRATION


def test_identity_id_matches_row_number(spark):
    rows = [(random.choice(["b", "a", None, "c"]), random.randint(0, 5)) for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    order = [F.col("k").asc_nulls_first(), F.col("v").asc_nulls_first()]
    got = sorted((r.id, r.k, r.v) for r in identity_id(df, order).collect())
    assert [g[0] for g in got] == list(range(500))
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    assert [(g[1], g[2]) for g in got] == expected


def test_one_row_per_key_takes_lowest_order(spark):
    df = spark.createDataFrame([("X", 3, "c"), ("X", 1, "a"), ("Y", 2, "b"), ("X", 2, "z")],
                               "code string, id int, city string")
    got = {r.code: r.city for r in one_row_per_key(df, ["code"], "id", ["city"]).collect()}
    assert got == {"X": "a", "Y": "b"}


def test_exact_quantiles_with_a_hot_value(spark):
    values = [1.0] * 3000 + [float(i) for i in range(1000)]
    df = spark.createDataFrame([("c", v) for v in values], "column_name string, value double")
    got = exact_quantiles(df.repartition(5), [0.25, 0.5, 0.75], ["q25", "median", "q75"]).first()
    ranked = sorted(values)
    n = len(ranked)

    def q(p):
        h = p * (n - 1)
        lo = int(h)
        return ranked[lo] + (h - lo) * (ranked[min(lo + 1, n - 1)] - ranked[lo])

    assert (got.q25, got.median, got.q75) == (q(0.25), q(0.5), q(0.75))


def test_latest_filing_per_record(spark):
    import datetime

    cols = IMMIGRATION.names
    base = {c: None for c in cols}

    def row(**kw):
        r = dict(base)
        r.update(kw)
        return tuple(r[c] for c in cols)

    d = datetime.date
    rows = [
        row(cicid=1.0, dtadfile="20160101", depdate=d(2016, 1, 5), port="AAA"),
        row(cicid=1.0, dtadfile="20160301", depdate=None, port="BBB"),
        row(cicid=1.0, dtadfile=None, depdate=d(2017, 1, 1), port="CCC"),
        row(cicid=2.0, dtadfile="20160101", depdate=None, port="ZZZ"),
        row(cicid=2.0, dtadfile="20160101", depdate=d(2016, 2, 1), port="YYY"),
        row(cicid=3.0, dtadfile="20160101", depdate=d(2016, 2, 1), port="BBB"),
        row(cicid=3.0, dtadfile="20160101", depdate=d(2016, 2, 1), port="AAA"),
        row(cicid=4.0, dtadfile="2016010", port="AAA"),
        row(cicid=4.0, dtadfile="20160101", port="BBB"),
    ]
    df = spark.createDataFrame(rows, IMMIGRATION.schema)
    got = {r.cicid: r.port for r in latest_filing_per_record(df).collect()}
    assert got == {1.0: "BBB", 2.0: "YYY", 3.0: "AAA", 4.0: "BBB"}
    w = Window.partitionBy("cicid").orderBy(F.col("dtadfile").desc_nulls_last())
    assert df.withColumn("r", F.row_number().over(w)).where("r = 1").count() == 4


def test_connected_components_settle_on_a_long_chain(spark):
    import random

    from portolan.operators.graph import connected_components, settle_links

    # A 400-node path with its ids in random order, plus a separate pair and a lone node.
    path = [f"n{i:04d}" for i in range(400)]
    random.Random(1).shuffle(path)
    links = list(zip(path, path[1:])) + [("x1", "x2")]
    edges = spark.createDataFrame(links, "src string, dst string")
    nodes = spark.createDataFrame([(n,) for n in path + ["x1", "x2", "z9"]], "node string")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert settle_links(edges)[1] <= 15
    assert len(got) == 403
    assert all(got[n] == "n0000" for n in path)
    assert got["x1"] == got["x2"] == "x1" and got["z9"] == "z9"


def test_identity_id_numbers_a_hot_key_the_same_way_on_any_partitioning(spark):
    rows = [("hot", i % 37, f"v{i}") for i in range(600)] + [("cold", 1, "x"), (None, 2, "y")]
    schema = "k string, n int, v string"
    order = [F.col("k").asc_nulls_first()]
    one = {r.id: (r.k, r.n, r.v) for r in identity_id(spark.createDataFrame(rows, schema).coalesce(1), order).collect()}
    many = {r.id: (r.k, r.n, r.v) for r in identity_id(spark.createDataFrame(rows, schema).repartition(9), order).collect()}
    assert sorted(one) == list(range(602))
    assert one == many
    assert one[0] == (None, 2, "y") and one[1] == ("cold", 1, "x")


def _hinted(df) -> bool:
    return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()


def test_value_bytes_measures_text_and_fixed_widths(spark):
    import datetime

    from portolan.operators.relational import value_bytes

    df = spark.createDataFrame([("abcd", 1, 2.0, datetime.date(2016, 1, 1), [1, 2]), (None, None, None, None, None)],
                               "s string, i int, d double, day date, xs array<int>")
    got = [r.b for r in df.select(value_bytes(df).alias("b")).collect()]
    # 8 overhead + 4 text + 4 int + 8 double + 4 date + len('{"xs":[1,2]}'), then the all-NULL row.
    assert got == [8 + 4 + 4 + 8 + 4 + 12, 8 + 0 + 4 + 8 + 4 + 2]


def test_broadcast_only_within_row_and_byte_bounds(spark):
    from portolan.operators.relational import broadcast_if_bounded

    df = spark.createDataFrame([("x" * 10,), ("y" * 10,), (None,)], "s string")
    measured = 3 * 8 + 20
    assert _hinted(broadcast_if_bounded(df, max_bytes=measured))
    assert not _hinted(broadcast_if_bounded(df, max_bytes=measured - 1))
    assert _hinted(broadcast_if_bounded(df, max_rows=3))
    assert not _hinted(broadcast_if_bounded(df, max_rows=2))
