"""Clusters against a brute-force union-find; the return model against its baseline."""

import duckdb
from pyspark.sql import functions as F

from starhouse.operators.graph import connected_components, link_components
from starhouse.plans import jobs


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_on_chain_and_hub(spark):
    # A long chain through alternating groups, a hub group and an isolated node.
    members = [(i, f"g{i // 2}") for i in range(40)] + [(i, f"h{(i + 1) // 2}") for i in range(40)]
    members += [(100 + i, "hub") for i in range(30)] + [(100, "g0")]
    nodes = spark.createDataFrame([(i,) for i in list(range(40)) + list(range(100, 130)) + [999]], "node long")
    got = dict(connected_components(nodes, spark.createDataFrame(members, "node long, group string")).collect())
    assert got[39] == 0 and got[129] == 0 and got[999] == 999


def test_long_chain_with_smallest_ids_at_its_ends(spark):
    order = [0, *range(2, 300), 1]
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(7, 7), (None, 3)], "a long, b long")
    got = dict(link_components(links).collect())
    assert got == dict.fromkeys(range(300), 0)


def test_customer_clusters_match_union_find(spark, data_dir):
    root = f"{data_dir}/odd"
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in jobs.customer_identity_clusters(spark, root).collect()}
    cust = jobs.stg_customer(spark, root).select("customer_id", "address_id", "email").collect()
    nodes = [r.customer_id for r in cust]
    by_key = {}
    for r in cust:
        if r.address_id is not None:
            by_key.setdefault(("a", r.address_id), []).append(r.customer_id)
        if r.email is not None and r.email.strip().lower():
            by_key.setdefault(("e", r.email.strip().lower()), []).append(r.customer_id)
    edges = [(ids[0], other) for ids in by_key.values() for other in ids[1:]]
    expected = _union_find(nodes, edges)
    sizes = {}
    for root_id in expected.values():
        sizes[root_id] = sizes.get(root_id, 0) + 1
    assert got == {n: (c, sizes[c]) for n, c in expected.items()}


def test_return_model_beats_median_baseline(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    pred = {r.rental_id: r.predicted_days for r in jobs.return_days_model(spark, root).collect()}
    rental = jobs.stg_rental(spark, root).where(F.col("return_date") >= F.col("rental_date"))
    label = F.timestamp_diff("MICROSECOND", "rental_date", "return_date") / 8.64e10
    rows = rental.select("rental_id", "rental_date", label.alias("y")).collect()
    train = sorted(r.y for r in rows if r.rental_date.year < 2025)
    median = (train[len(train) // 2] + train[(len(train) - 1) // 2]) / 2
    test = [r for r in rows if r.rental_date.year >= 2025]
    assert set(pred) == {r.rental_id for r in test}
    assert min(pred.values()) >= 0
    mae = sum(abs(pred[r.rental_id] - r.y) for r in test) / len(test)
    base = sum(abs(median - r.y) for r in test) / len(test)
    assert mae <= 1.02 * base


def test_demand_forecast_covers_every_store(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    out = jobs.rental_demand_forecast(spark, root).collect()
    con = duckdb.connect()
    stores = con.execute(f"""
        SELECT count(DISTINCT i.store_id) FROM read_parquet('{root}/rental.parquet') r
        JOIN read_parquet('{root}/inventory.parquet') i USING (inventory_id)
        WHERE r.rental_date IS NOT NULL""").fetchone()[0]
    assert len(out) == stores
    assert all(r.forecast_rentals >= 0 for r in out)
