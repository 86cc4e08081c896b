"""Approximate and learned jobs, checked against exact answers from the same rows."""

import math
import os

import pytest
from pyspark.sql import functions as F

from portolan.jobs import inputs, profiling, reports
from portolan.plans import places


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_admissions(spark, mid_dir):
    arrivals = inputs.arrivals(spark, mid_dir).where(F.col("admnum").isNotNull())
    exact = {r.port: r.n for r in arrivals.groupBy("port").agg(F.count_distinct("admnum").alias("n")).collect()}
    approx = {r.port: r.admissions for r in reports.approx_distinct_admissions_by_port(spark, mid_dir).collect()}
    assert approx.keys() == exact.keys()
    for port, n in exact.items():
        if n < 100:
            assert approx[port] == n
        else:
            assert abs(approx[port] - n) <= 0.05 * n


def test_approx_stay_quantiles_ranks(spark, mid_dir):
    stays = {}
    for r in (inputs.arrivals(spark, mid_dir)
              .where("arrdate is not null and depdate is not null and depdate >= arrdate")
              .select("visatype", F.datediff("depdate", "arrdate").alias("s")).collect()):
        stays.setdefault(r.visatype, []).append(r.s)
    got = {r.visatype: r for r in reports.approx_stay_quantiles(spark, mid_dir).collect()}
    assert got.keys() == stays.keys()
    for vt, values in stays.items():
        values.sort()
        n = len(values)
        assert got[vt].stays == n
        for p, v in [(0.5, got[vt].p50), (0.9, got[vt].p90), (0.99, got[vt].p99)]:
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_top_airlines_bounds(spark, mid_dir):
    counts = {r.airline: r.n for r in inputs.arrivals(spark, mid_dir).where("airline is not null")
              .groupBy("airline").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = {r.airline: r.arrivals for r in reports.approx_top_airlines(spark, mid_dir).collect()}
    for airline, n in counts.items():
        if n >= 0.01 * total:
            assert airline in got
        if n < 0.009 * total:
            assert airline not in got
    for airline, est in got.items():
        assert abs(est - counts[airline]) <= 0.001 * total


def test_numeric_summary_approx_matches_exact(spark, mid_dir):
    exact = {r.column_name: r for r in profiling.numeric_summary(spark, mid_dir).collect()}
    approx = {r.column_name: r for r in profiling.numeric_summary_approx(spark, mid_dir).collect()}
    arrivals = inputs.arrivals(spark, mid_dir)
    for name, e in exact.items():
        a = approx[name]
        assert a["count"] == e["count"]
        for f in ["mean", "stddev", "min", "max"]:
            if e[f] is None:
                assert a[f] is None
            else:
                assert math.isclose(a[f], e[f], rel_tol=1e-9, abs_tol=1e-9)
        values = sorted(r[0] for r in arrivals.select(F.nanvl(F.col(name), F.lit(None)).alias("v"))
                        .where("v is not null").collect())
        n = len(values)
        for p, v in [(0.25, a.q25), (0.5, a.median), (0.75, a.q75)]:
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= p * (n - 1) <= hi + 0.01 * n


def test_city_link_components_match_union_find(spark, small_dir):
    nodes, edges = places.place_graph(inputs.ports(spark, small_dir, with_id=False),
                                      inputs.raw(spark, small_dir, "airport_codes"))
    parent = {r.node: r.node for r in nodes.collect()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in edges.collect():
        a, b = find(e.src), find(e.dst)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.node: (r.component, r.size) for r in places.city_link_components(
        inputs.ports(spark, small_dir, with_id=False), inputs.raw(spark, small_dir, "airport_codes")).collect()}
    assert got == expected
