import os
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pytest

from cartlake.operators import journeys
from cartlake.plans import jobs
from cartlake.plans.inputs import Sources

BOUGHT = ("confirmed", "shipped", "delivered")


def order_chance(chains, removed):
    """Chance of an order in a chain learned from journeys, if no step to `removed` leads on."""
    names = sorted({r for refs, _ in chains for r in refs}, key=str)
    places = ["start", *names]
    steps = Counter()
    for refs, ordered in chains:
        path = [0, *[1 + names.index(r) for r in refs], "order" if ordered else "loss"]
        steps.update(zip(path, path[1:]))
    a, b = np.eye(len(places)), np.zeros(len(places))
    for i in range(len(places)):
        total = sum(n for (x, _), n in steps.items() if x == i)
        for (x, y), n in steps.items():
            if x == i and y == "order":
                b[i] += n / total
            elif x == i and y != "loss" and (y == 0 or names[y - 1] != removed):
                a[i, y] -= n / total
    return np.linalg.solve(a, b)[0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_attribution_equals_removing_each_referrer(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    src = Sources(spark, source)
    visits = {}
    for e in src.clickstream_sessions.where("customer_id IS NOT NULL AND event_timestamp IS NOT NULL").collect():
        visit = (e.event_timestamp, e.event_id, e.referrer)
        visits[e.customer_id, e.session_id] = min(visits.get((e.customer_id, e.session_id), visit), visit, key=lambda v: v[:2])
    steps = [(c, v[0], 0, s, v[2]) for (c, s), v in visits.items()]
    steps += [(o.customer_id, o.order_timestamp, 1, o.order_id, o.total_amount or 0.0) for o in src.orders_current.collect()
              if o.status in BOUGHT and o.order_timestamp]
    chains, revenue = [], 0.0
    for _, own in groupby(sorted(steps, key=lambda s: s[:4]), key=lambda s: s[0]):
        refs = []
        for _, _, kind, _, value in own:
            if kind == 0:
                refs.append(value)
                continue
            if refs:
                chains.append((refs, True))
                revenue += value
            refs = []
        if refs:
            chains.append((refs, False))
    p = order_chance(chains, "no referrer")
    effect = {r: 1 - order_chance(chains, r) / p for refs, _ in chains for r in refs}
    found = {r.referrer: r for r in jobs.channel_attribution(spark, source).collect()}
    assert found.keys() == effect.keys() and len(found) > 3
    for name, e in effect.items():
        assert found[name].removal_effect == pytest.approx(e, abs=1e-9)
        assert found[name].credited_revenue == pytest.approx(revenue * e / sum(effect.values()), rel=1e-7)


EVENTS = "event_id string, session_id string, customer_id string, referrer string, event_type string, product_id string, event_timestamp timestamp"
ORDERS = "order_id string, customer_id string, status string, order_timestamp timestamp, total_amount double"


def test_attribution_without_orders_or_visits(spark):
    events = spark.createDataFrame([("e1", "s1", "c1", "mail", "page_view", None, None)], EVENTS).selectExpr(
        "* EXCEPT (event_timestamp)", "timestamp '2024-01-01 10:00:00' AS event_timestamp")
    none = spark.createDataFrame([], ORDERS)
    assert [tuple(r) for r in journeys.channel_attribution(events, none).collect()] == [("mail", 0.0, 0.0)]
    assert journeys.channel_attribution(events.limit(0), none).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_flow_scores_equal_the_chain_written_out(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    views = [(e.session_id, e.event_timestamp, e.event_id, e.product_id) for e in Sources(spark, source).clickstream_sessions.collect()
             if e.event_type == "product_view" and e.product_id is not None and e.event_timestamp]
    moves = Counter()
    for _, own in groupby(sorted(views), key=lambda v: v[0]):
        seen = [v[3] for v in own]
        moves.update((a, b) for a, b in zip(seen, seen[1:]) if a != b)
    names = sorted({v[3] for v in views})
    at = {name: i for i, name in enumerate(names)}
    step = np.zeros((len(names), len(names)))
    for (a, b), n in moves.items():
        step[at[a], at[b]] = n
    out = step.sum(axis=1)
    chain = np.full_like(step, 1 / len(names))
    chain[out > 0] = 0.15 / len(names) + 0.85 * step[out > 0] / out[out > 0, None]
    score = np.full(len(names), 1 / len(names))
    for _ in range(300):
        score = score @ chain
    found = {r.product_id: r for r in jobs.product_flow_rank(spark, source).collect()}
    assert sorted(found) == names
    assert [found[n].moves_out for n in names] == out.tolist() and [found[n].moves_in for n in names] == step.sum(axis=0).tolist()
    np.testing.assert_allclose([found[n].flow_score for n in names], score, rtol=1e-8)


def test_flow_scores_by_joins_are_the_same(spark, monkeypatch):
    moves = spark.createDataFrame([("a", "b", 3), ("b", "a", 1), ("b", "c", 2), ("d", "c", 1)], "product_id string, to string, n long")
    products = spark.createDataFrame([(p,) for p in "abcde"], "product_id string")
    in_a_task = sorted(journeys.flow_scores(moves, products, 12).collect())
    monkeypatch.setattr(journeys, "PAIRS_IN_A_TASK", 0)
    by_joins = sorted(journeys.flow_scores(moves, products, 12).collect())
    assert [r[0] for r in by_joins] == list("abcde")
    np.testing.assert_allclose([r[1] for r in by_joins], [r[1] for r in in_a_task], rtol=1e-12)


def test_no_views(spark):
    assert journeys.product_flow_rank(spark.createDataFrame([], EVENTS)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_baskets_equal_counts_of_all_sets(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    orders = Sources(spark, source).orders_current.collect()
    baskets = [b for b in ({i for i in (o.product_ids or "").split("|") if i} for o in orders if o.status in BOUGHT) if b]
    counts = Counter(s for b in baskets for k in range(1, len(b) + 1) for s in combinations(sorted(b), k))
    n = len(baskets)
    want = {"|".join(s): (c, c / n, c / n / np.prod([counts[i,] / n for i in s])) for s, c in counts.items() if len(s) > 1 and c >= max(2, n / 10_000)}
    found = {r.products: tuple(r)[1:] for r in jobs.frequent_baskets(spark, source).collect()}
    assert found.keys() == want.keys()
    for products, values in want.items():
        assert found[products] == pytest.approx(values, rel=1e-12)


def test_large_baskets_are_shared_out_by_size(spark, monkeypatch):
    from cartlake.operators import baskets

    shares = []

    class Search(baskets.FPGrowth):
        def fit(self, dataset):
            shares.append((self.getNumPartitions(), dataset.rdd.getNumPartitions()))
            return super().fit(dataset)

    monkeypatch.setattr(baskets, "FPGrowth", Search)
    monkeypatch.setattr(baskets, "SHARE", 10, raising=False)
    orders = spark.createDataFrame([("shipped", "a|b|c")] * 100, "status string, product_ids string").coalesce(1)
    found = {r.products: r.baskets for r in baskets.frequent_baskets(orders).collect()}
    assert found == {"a|b": 100, "a|c": 100, "b|c": 100, "a|b|c": 100}
    assert shares == [(30, 30)]


def test_no_baskets(spark):
    from cartlake.operators.baskets import frequent_baskets

    assert frequent_baskets(spark.createDataFrame([("shipped", "|"), ("shipped", None)], "status string, product_ids string")).count() == 0
