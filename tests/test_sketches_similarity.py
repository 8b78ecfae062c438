"""Approximate and similarity queries checked against brute force: exact pair
search, union-find clusters, exact keyword counts and exact price ranks."""

import itertools

import pytest

from table_checks import AT_SQL, data_dir, duck
from feedlake.operators.components import connected_components
from feedlake.plans import crypto, crypto_sql, news, news_sql

SETS = ["sf0.01", "odd"]


def _true_pairs(spark, src):
    sets = {}
    for r in news.current_articles(spark, src).select("article_id", "title").collect():
        if r.title is None:
            continue
        w = set(r.title.lower().split())
        if len(w) >= 3:
            sets[r.article_id] = w
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            out[(a, b)] = j
    return out


@pytest.mark.parametrize("tables", SETS)
def test_near_duplicates_recall_and_exact_jaccard(spark, tables):
    src = data_dir(tables)
    truth = _true_pairs(spark, src)
    got = {(r[0], r[1]): r[2] for r in news.news_near_duplicates(spark, src).collect()}
    assert len(set(truth) & set(got)) >= 0.95 * len(truth)
    for pair, j in got.items():
        assert pair[0] < pair[1] and j >= 0.7
        assert j == pytest.approx(truth.get(pair, j))


@pytest.mark.parametrize("tables", SETS)
def test_duplicate_clusters_are_components(spark, tables):
    src = data_dir(tables)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in _true_pairs(spark, src):
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for x in list(parent):
        comps.setdefault(find(x), []).append(x)
    want = {x: (min(c), len(c)) for c in comps.values() for x in c}
    got = {r[0]: (r[1], r[2]) for r in news.news_duplicate_clusters(spark, src).collect()}
    assert got == want


def test_connected_components_on_a_chain(spark):
    nodes = spark.createDataFrame([(i, f"n{i:02d}") for i in range(10)], "node int, label string")
    edges = spark.createDataFrame([(i, i + 1) for i in range(9) if i != 4], "src int, dst int")
    labels = {r[0]: r[1] for r in connected_components(nodes, edges).collect()}
    assert labels == {i: ("n00" if i <= 4 else "n05") for i in range(10)}


@pytest.mark.parametrize("tables", SETS)
def test_approx_top_keywords_bounds(spark, tables):
    src = data_dir(tables)
    exact = duck(src).execute(news_sql.NEWS_KEYWORD_DAILY_SQL.replace("{at}", AT_SQL)).fetchall()
    n = {}
    for day, _, c in exact:
        n[day] = n.get(day, 0) + c
    counts = {(d, k): c for d, k, c in exact}
    got = {(r[0], r[1]): r[2] for r in news.approx_top_keywords(spark, src).collect()}
    for (d, k), c in counts.items():
        if c >= 0.01 * n[d]:
            assert (d, k) in got
    for (d, k), est in got.items():
        assert counts[(d, k)] >= 0.005 * n[d]
        assert abs(est - counts[(d, k)]) <= 0.005 * n[d]


@pytest.mark.parametrize("tables", SETS)
def test_approx_price_quantiles_rank_error(spark, tables):
    src = data_dir(tables)
    prices = {}
    sql = "WITH " + crypto_sql.CLEANED_CRYPTO_CTE.replace("{at}", AT_SQL) + " SELECT coin_id, ingestion_date, CAST(price_usd AS DOUBLE) FROM cleaned"
    for coin, day, p in duck(src).execute(sql).fetchall():
        prices.setdefault((coin, day), []).append(p)
    got = crypto.approx_price_quantiles(spark, src).collect()
    assert len(got) == len(prices)
    for r in got:
        ps = prices[(r["coin_id"], r["ingestion_date"])]
        n = len(ps)
        assert r["quotes"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            assert sum(p < v for p in ps) <= q * n + 0.01 * n
            assert sum(p <= v for p in ps) >= q * n - 0.01 * n


def test_exact_percentiles_on_skewed_groups(spark):
    import random

    from feedlake.operators.quantiles import exact_percentiles

    rng = random.Random(5)
    # Made-up values: one group holds most rows, one group is null, one has a single row.
    rows = [("hot", rng.uniform(-50, 500)) for _ in range(3000)] + [(None, float(i)) for i in range(7)]
    rows += [("one", 4.0)] + [("ties", 1.0)] * 4 + [("ties", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r["g"]: (r["n"], r["p50"], r["p95"]) for r in
           exact_percentiles(df, ["g"], "v", [0.5, 0.95], ["p50", "p95"]).collect()}

    def brute(vals, q):
        vals = sorted(vals)
        pos = q * (len(vals) - 1)
        lo, hi = int(pos // 1), int(-(-pos // 1))
        return vals[lo] + (pos - lo) * (vals[hi] - vals[lo])

    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g][0] == len(vals)
        assert got[g][1] == pytest.approx(brute(vals, 0.5))
        assert got[g][2] == pytest.approx(brute(vals, 0.95))


def test_components_join_a_long_chain_and_a_star(spark):
    from feedlake.operators.components import component_roots

    edges = [(i, i + 1) for i in range(200)] + [(1000 + i, 999) for i in range(30)]
    roots = component_roots(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {(r["node"], r["root"]) for r in roots} == {(i, 0) for i in range(201)} | {(i, 999) for i in range(999, 1030)}


def test_set_candidates_hold_all_near_copies_and_few_others(spark):
    import random

    from feedlake.operators.similarity import minhash_candidates, prefix_candidates

    # Made-up word sets: a few words are in most sets, and every fifth set is a changed copy of the one before.
    rng, sets = random.Random(3), []
    for i in range(1500):
        if i % 5 == 4:
            words = set(sorted(sets[-1])[1:]) | ({f"new{i}"} if i % 2 else set())
        else:
            words = {f"w{int(rng.paretovariate(0.5)) % 400}" for _ in range(rng.randint(3, 18))}
        sets.append(words or {"none"})
    ids = {frozenset(s): i for i, s in enumerate(sets)}
    df = spark.createDataFrame([(i, sorted(s)) for s, i in ids.items()], "sid int, words array<string>")
    for threshold in (0.8, 0.5):
        true = {(i, j) for s, i in ids.items() for t, j in ids.items() if i < j and len(s & t) >= threshold * len(s | t)}
        exact = {tuple(r) for r in prefix_candidates(df, threshold).collect()}
        assert true and true <= exact
        assert len(exact) < 4 * len(true)
    true = {(i, j) for s, i in ids.items() for t, j in ids.items() if i < j and len(s & t) >= 0.8 * len(s | t)}
    found = {tuple(r) for r in minhash_candidates(df, 0.8).collect()}
    assert len(true & found) >= 0.95 * len(true) and len(found) < 4 * len(true)
