"""Film recommendations: complete, new to each customer, and about as good as the most popular films or better."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from starhouse.plans import jobs, reports


def test_recommendations_reach_later_rentals(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rentals = reports.known_rentals(jobs.warehouse(spark, root)).where("customer_id is not null and film_id is not null")
    later = F.col("rental_date") >= F.lit("2025-01-01").cast("timestamp_ntz")
    seen, wanted = defaultdict(set), defaultdict(set)
    for customer, film, is_later in rentals.where("rental_date is not null").select("customer_id", "film_id", later).collect():
        (wanted if is_later else seen)[customer].add(film)
    popular = [f for f, _ in sorted(Counter(f for films in seen.values() for f in films).items(), key=lambda i: (-i[1], i[0]))]
    got = defaultdict(dict)
    for customer, rank, film in jobs.film_recommendations(spark, root).collect():
        got[customer][rank] = film
    assert set(got) == {c for c in seen if len(seen[c]) < len(popular)}  # who has seen every film gets none
    for customer, ranks in got.items():
        assert sorted(ranks) == list(range(1, min(10, len(popular) - len(seen[customer])) + 1))
        assert not seen[customer] & set(ranks.values()) and len(set(ranks.values())) == len(ranks)
    judged = [c for c in seen if wanted[c] & set(popular)]
    hits = sum(bool(wanted[c] & set(got[c].values())) for c in judged)
    plain = sum(bool(wanted[c] & set([f for f in popular if f not in seen[c]][:10])) for c in judged)
    print("customers reached", hits, "by popularity", plain, "of", len(judged))
    assert hits >= 0.8 * plain
