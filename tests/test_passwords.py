"""Password updates on a few rows with the expected outcome written out."""

from contrail.plans.passwords import clients_after_updates, judged_in_order


def test_updates_apply_in_the_order_they_were_submitted(spark):
    client = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, password_hash string")
    rows = [(1, 1, "x", 10), (2, 1, "a", 20), (3, 1, "x", 5), (4, 1, "X", 20), (5, 2, "b", 90_000), (6, 9, "z", 1)]
    updates = spark.createDataFrame(rows, "update_id long, client_id long, password_hash string, s long").selectExpr(
        "update_id", "client_id", "password_hash", "timestamp_seconds(s) submitted_at")
    judged = judged_in_order(client, updates)
    assert {r.update_id: r.reason for r in judged.collect()} == {
        3: None, 1: "password reused", 2: None, 4: None, 5: "password reused", 6: "unknown client"}
    after = clients_after_updates(client, judged).selectExpr("id", "password_hash", "accepted", "rejected", "unix_seconds(changed_at)")
    assert sorted(map(tuple, after.collect())) == [(1, "X", 3, 1, 20), (2, "b", 0, 1, None), (3, "c", 0, 0, None)]
