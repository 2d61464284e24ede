"""Vector operators against brute force, and URL judgements against cases worked by hand."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tollgate.llm import embedding_dedup, nearest, url_reputation

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(12, 16))
    rows = [(i, (base[i % 12] + rng.normal(size=16) * (0.05 if i % 3 else 0.35)).astype("f4").tolist(), i % 2)
            for i in range(400)]
    rows += [(1000 + i, rows[0][1], 0) for i in range(30)]  # copies
    odd = [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [float("nan")] * 16, 0), (2003, [None] * 16, 0),
           (2004, rows[0][1], None), (2020, [float("inf")] * 16, 1), (2005, [1.0, 2.0], 0)]
    return rows, spark.createDataFrame(rows + odd, SCHEMA).cache()


def test_duplicate_vectors_match_brute_force(vectors):
    rows, table = vectors
    unit = np.array([r[1] for r in rows], dtype=float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels, ids = np.array([r[2] for r in rows]), np.array([r[0] for r in rows])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    group = ids.copy()
    for _ in ids:
        group = np.array([group[near].min() for near in linked])
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    assert len(found) == len(rows) + 7
    for at, i in enumerate(ids):
        assert (found[i].n_links, found[i].component_id) == (linked[at].sum() - 1, group[at])
        assert found[i].kept == (found[i].component_id == i)
    assert all(found[i].n_links == 0 and found[i].kept for i in found if i >= 2000)


def test_no_link_between_lists_of_unevenly_spread_vectors_is_missed(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LIST_ROWS", 60)  # 20 lists
    rng = np.random.default_rng(5)
    scale = 1 / np.arange(1, 257)
    base = rng.normal(size=(600, 256)) * scale
    points = np.concatenate([base, base + rng.normal(size=base.shape) * scale / 4]).astype("f4")
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    group = np.arange(len(points))
    while (group != (group := np.array([group[near].min() for near in linked]))).any():
        pass
    table = spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(points)], SCHEMA)
    found = sorted(embedding_dedup.near_duplicate_vectors(table).collect())
    assert [r.n_links for r in found] == (linked.sum(axis=1) - 1).tolist()
    assert [r.component_id for r in found] == group.tolist()


def test_of_near_vectors_in_two_lists_one_visits_the_other():
    rng = np.random.default_rng(3)
    base = rng.normal(size=(600, 16))
    unit = np.concatenate([base, base + rng.normal(size=base.shape) * 0.2])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    coder = embedding_dedup.Quantiser(unit, 20)
    own, who, where = coder.visits(unit, (2 - 2 * 0.93) ** 0.5)
    visited = np.zeros((len(unit), len(coder.lists)), dtype=bool)
    visited[who, where] = True
    near = unit @ unit.T >= 0.93
    left, right = np.nonzero(near)
    apart = own[left] != own[right]
    assert apart.any() and visited[left, own[right]][~apart].all()
    assert (visited[left, own[right]] ^ visited[right, own[left]])[apart].all()
    for at in range(len(coder.lists)):
        filed = np.flatnonzero(own == at)
        assert coder.near(unit, *coder.bounds(unit[filed], at, 0.93), at)[near[:, filed]].all()


def test_repeated_rows_are_copies_and_rows_without_an_id_link_with_nothing(spark):
    one, other = [1.0, 0.0, 0.5], [0.0, 1.0, 0.0]
    rows = [(1, one, 0), (1, one, 0), (2, one, 0), (3, [1.0, 0.01, 0.5], 0), (4, one, 1), (5, other, 0), (5, other, 0),
            (None, one, 0)]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False), (4, 0, 4, True), (5, 1, 5, True), (5, 1, 5, True),
        (None, 0, None, True)], key=str)


def test_list_sizes_join_without_shuffling_vectors(spark):
    rows = [(i, 1, 0, p.tolist()) for i, p in enumerate(np.random.default_rng(4).normal(size=(2000, 32)))]
    classes = spark.createDataFrame(rows, "class long, members long, label int, embedding array<float>")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")  # more than the sizes, less than the vectors
    try:
        plan = embedding_dedup._links(classes, 2000, 1, 0.93)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_filing_vectors_in_many_lists_takes_little_memory():
    import tracemalloc

    rng = np.random.default_rng(1)
    coder = embedding_dedup.Quantiser(rng.normal(size=(700, 64)), 5)
    coder.lists = rng.normal(size=(2000, 64))
    unit = rng.normal(size=(2048, 64))
    tracemalloc.start()
    coder.visits(unit / np.linalg.norm(unit, axis=1, keepdims=True), 0.37)
    assert tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()


def test_nearest_vectors_match_brute_force(vectors):
    rows, table = vectors
    found = nearest.nearest(table, F.col("vec_id") % 20 == 0, k=5, query_block=7, row_block=50).orderBy("query_id", "rank").collect()
    points = {r[0]: np.array(r[1], dtype=float) for r in rows} | {2004: np.array(rows[0][1], dtype=float)}
    expected = []
    for query in sorted(i for i in points if i % 20 == 0):
        best = sorted((-(points[query] * points[i]).sum(), i) for i in points if i != query)[:5]
        expected += [(query, rank + 1, i) for rank, (_, i) in enumerate(best)]
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == expected
    few = nearest.nearest(table.where("vec_id in (0, 3, 6)"), F.col("vec_id") == 0)
    assert [r.rank for r in few.orderBy("rank").collect()] == [1, 2]


def test_empty_vector_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert embedding_dedup.near_duplicate_vectors(none).count() == 0
    assert nearest.nearest(none, F.lit(True)).count() == 0


def test_url_rules_and_parts(spark):
    cases = {
        "http://A.Example.NET/en/x?q=/#y": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "https://www.example.com/de/1": ("www.example.com", "/de/1", "example.com/de/", "block"),
        "https://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
        "http://x.org/fr/?a=://b": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://x.com?u=/de/": ("x.com", "", None, "allow"),
        "http://x.com#/de/": ("x.com", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    labels = spark.createDataFrame([], "page_id long, bad int")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_urls(pages, labels).collect()}
    assert found == dict(enumerate(cases.values()))
    assert url_reputation.judge_urls(pages.limit(0), labels).count() == 0


def test_bad_hosts_are_blocked_and_thin_evidence_is_not_enough(spark):
    pages = [(i, f"http://{('bad', 'good')[i % 2]}.site{i % 2}.com/{i}") for i in range(400)]
    pages += [(500, "http://new.site1.com/"), (501, "http://lone.other.com/")]
    labels = [(i, int(i % 2 == 0)) for i in range(200)] + [(501, 1)]
    found = {r.page_id: r for r in url_reputation.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"),
        spark.createDataFrame(labels, "page_id long, bad int")).collect()}
    assert all(found[i].verdict == ("block", "allow")[i % 2] for i in range(400))
    assert found[500].verdict == "allow" and found[500].bad_rate < 0.3


def test_new_hosts_under_shared_suffixes_follow_their_own_domain(spark):
    known = [(f"h{i}.{kind}{i % 5}.co.uk", int(kind == "bad")) for kind in ("bad", "good") for i in range(50)] * 4
    new = [(f"new.{kind}{i}.co.uk", None) for kind in ("bad", "good") for i in range(5)]
    rates = {r.host: r.rate for r in url_reputation.host_bad_rates(
        spark.createDataFrame(known + new, "host string, bad int")).collect()}
    assert all(rates[f"new.bad{i}.co.uk"] > 0.8 and rates[f"new.good{i}.co.uk"] < 0.2 for i in range(5))


def shrunk(groups, prior):
    """Posterior mean rate and prior strength of each group (bad, labelled), worked in plain Python."""
    seen = {g: (bad, n, prior(g)) for g, (bad, n) in groups.items() if n}
    off = sum(n * (bad / n - p) ** 2 / (p * (1 - p)) for bad, n, p in seen.values())
    alike = (off - len(seen)) / max(sum(n - 1 for _, n, _ in seen.values()), 1)
    strength = (1 - min(max(alike, 0.001), 0.999)) / min(max(alike, 0.001), 0.999)
    return {g: (strength * prior(g) + bad) / (strength + n) for g, (bad, n) in groups.items()}, strength


def test_host_rates_match_plain_python(spark):
    rng = np.random.default_rng(7)
    hosts = [f"h{i}.site{i % 9}.{('com', 'org', 'net')[i % 3]}" for i in range(60)]
    rows = [(hosts[i], None if i % 4 == 0 else int(rng.random() < (i % 9) / 9)) for i in rng.integers(0, 60, 3000).tolist()]
    rows += [("unseen.site1.org", None), ("", 1), ("localhost", None)]

    def counted(key):
        groups = {}
        for name, bad in rows:
            was = groups.get(key(name), (0, 0))
            groups[key(name)] = (was[0] + (bad or 0), was[1] + (bad is not None))
        return groups

    def suffix(name):
        return name.split(".")[-1]

    total = [bad for _, bad in rows if bad is not None]
    overall = (sum(total) + 1) / (len(total) + 2)
    suffixes, _ = shrunk(counted(suffix), lambda _: overall)
    domains, _ = shrunk(counted(lambda h: ".".join(h.split(".")[-2:])), lambda d: suffixes[suffix(d)])
    rates, strength = shrunk(counted(str), lambda h: domains[".".join(h.split(".")[-2:])])
    found = {r.host: r for r in url_reputation.host_bad_rates(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert {h: r.rate for h, r in found.items()} == pytest.approx(rates)
    for name, (_, n) in counted(str).items():
        spread = (rates[name] * (1 - rates[name]) / (n + strength + 1)) ** 0.5
        assert found[name].least_rate == pytest.approx(rates[name] - 1.645 * spread)
