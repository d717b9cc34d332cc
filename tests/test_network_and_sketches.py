"""Graph, approximate and sampling queries against brute-force computations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque

import numpy as np
import pytest

from conftest import duck
from flightdeck.plans import network, summaries

_EDGES_SQL = """
SELECT trim(Origin) AS s, trim(Dest) AS d, count(*) AS n FROM flights
WHERE Cancelled IS DISTINCT FROM '1' AND Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY 1, 2
"""


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    from conftest import DATA_ROOT
    return f"{DATA_ROOT}/{request.param}"


def _edges(data_dir, loops):
    rows = duck(data_dir).execute(_EDGES_SQL).fetchall()
    return [(s, d, n) for s, d, n in rows if loops or s != d]


def test_pagerank_matches_power_iteration(spark, data_dir):
    got = {r[0]: r[1] for r in network.airport_pagerank(spark, data_dir).collect()}
    edges = _edges(data_dir, loops=False)
    nodes = sorted({x for s, d, _ in edges for x in (s, d)})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, c in edges:
        w[idx[s], idx[d]] += c
    out = w.sum(1)
    p = np.zeros((n, n))
    has_out = out > 0
    p[has_out] = w[has_out] / out[has_out, None]
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (r @ p + r[~has_out].sum() / n)
    assert set(got) == set(nodes)
    assert max(abs(got[v] - r[idx[v]]) / r[idx[v]] for v in nodes) < 1e-4
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_match_union_find(spark, data_dir):
    got = {r[0]: (r[1], r[2]) for r in network.airport_connected_components(spark, data_dir).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d, _ in _edges(data_dir, loops=True):
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    want = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    assert got == want


def test_hops_match_breadth_first_search(spark, data_dir):
    got = {r[0]: r[1] for r in network.hops_from_hub(spark, data_dir).collect()}
    edges = _edges(data_dir, loops=False)
    out_legs = Counter()
    adj = defaultdict(set)
    for s, d, n in edges:
        out_legs[s] += n
        adj[s].add(d)
    hub = min(out_legs, key=lambda a: (-out_legs[a], a))
    dist = {hub: 0}
    queue = deque([hub])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    assert got == dist


def test_distinct_estimates_within_five_percent(spark, data_dir):
    con = duck(data_dir)
    exact_routes = dict(con.execute(
        "SELECT trim(UniqueCarrier), count(DISTINCT trim(Origin) || '-' || trim(Dest)) FROM flights "
        "WHERE UniqueCarrier IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in summaries.distinct_routes_per_carrier_approx(spark, data_dir).collect()}
    assert set(got) == set(exact_routes)
    assert all(abs(got[c] - exact_routes[c]) <= 0.05 * exact_routes[c] for c in got)
    exact_tails = dict(con.execute(
        "SELECT trim(UniqueCarrier), count(DISTINCT trim(TailNum)) FROM flights "
        "WHERE UniqueCarrier IS NOT NULL AND TailNum IS NOT NULL "
        "AND trim(TailNum) NOT IN ('NA', '0', 'UNKNOW') GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in summaries.distinct_tails_per_carrier_approx(spark, data_dir).collect()}
    assert set(got) == set(exact_tails)
    assert all(abs(got[c] - exact_tails[c]) <= 0.05 * exact_tails[c] for c in got)


def test_quantiles_within_one_percent_of_rank(spark, data_dir):
    values = defaultdict(list)
    for c, d in duck(data_dir).execute(
            "SELECT trim(UniqueCarrier), TRY_CAST(ArrDelay AS DOUBLE) FROM flights "
            "WHERE TRY_CAST(ArrDelay AS DOUBLE) IS NOT NULL").fetchall():
        values[c].append(d)
    rows = summaries.arrival_delay_quantiles_by_carrier(spark, data_dir).collect()
    assert {r.carrier for r in rows} == set(values)
    for r in rows:
        v = sorted(values[r.carrier])
        n = len(v)
        assert r.n == n
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert v[lo - 1] <= got <= v[hi - 1]


def test_heavy_hitters(spark, data_dir):
    counts = dict(duck(data_dir).execute(
        "SELECT trim(Origin) || '-' || trim(Dest), count(*) FROM flights "
        "WHERE Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r[0]: r[1] for r in summaries.heavy_hitter_routes_approx(spark, data_dir).collect()}
    assert {r for r, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[r] >= 0.009 * total and abs(got[r] - counts[r]) <= 0.001 * total for r in got)


def test_stratified_sample_sizes_and_membership(spark, data_dir):
    sample = summaries.stratified_sample_by_carrier(spark, data_dir)
    rows = [tuple(r) for r in sample.collect()]
    flights = duck(data_dir).execute("SELECT trim(UniqueCarrier), * FROM flights").fetchall()
    per_carrier = Counter(r[0] for r in flights)
    got = Counter(r[0] for r in rows)
    assert got == Counter({c: min(n, 200) for c, n in per_carrier.items()})
    available = Counter(flights)
    assert all(n <= available[row] for row, n in Counter(rows).items())
    again = sorted(map(tuple, summaries.stratified_sample_by_carrier(spark, data_dir).collect()), key=str)
    assert again == sorted(rows, key=str)
