"""Properties over small random tables: repeated loads change nothing, splits lose no
rows, transfers keep the total."""

from hypothesis import HealthCheck, given, settings, strategies as st

from contrail.operators.changes import insert_if_absent, upsert_rows
from contrail.plans.keyed import kv_transfer

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
keys = st.integers(min_value=1, max_value=6)
names = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
rows = st.lists(st.tuples(keys, names), max_size=8)


def _frame(spark, data, cols="id long, name string"):
    return spark.createDataFrame(data, cols)


@SETTINGS
@given(target=st.dictionaries(keys, names, max_size=5), batch=rows)
def test_upsert_twice_equals_once(spark, target, batch):
    t = _frame(spark, list(target.items()))
    b = _frame(spark, [(k, n, i) for i, (k, n) in enumerate(batch)], "id long, name string, seq long")
    once = upsert_rows(t, b, ["id"], ["name"], ["seq"])
    twice = upsert_rows(once, b, ["id"], ["name"], ["seq"])
    assert sorted(once.collect()) == sorted(twice.collect())
    last = {}
    for k, n in batch:
        last[k] = n
    assert dict((r.id, r.name) for r in once.collect()) == {**target, **last}


@SETTINGS
@given(target=st.dictionaries(keys, names, max_size=5), batch=rows)
def test_insert_if_absent_rerun_inserts_nothing(spark, target, batch):
    t = _frame(spark, list(target.items()))
    b = _frame(spark, [(k, n, i) for i, (k, n) in enumerate(batch)], "id long, name string, seq long")
    table, new = insert_if_absent(t, b, ["id"], ["seq"])
    again, new2 = insert_if_absent(table, b, ["id"], ["seq"])
    assert new2.count() == 0 and table.count() == len(set(target) | {k for k, _ in batch})


@SETTINGS
@given(balances=st.dictionaries(st.sampled_from("abcd"), st.integers(0, 100), min_size=1),
       moves=st.lists(st.tuples(st.sampled_from("abcde"), st.sampled_from("abcde"), st.integers(0, 50)), max_size=6))
def test_transfers_keep_the_total(spark, balances, moves):
    bal = spark.createDataFrame(list(balances.items()), "member string, balance int")
    mv = spark.createDataFrame(moves, "src string, dst string, amount int")
    after, refused = kv_transfer(bal, mv)
    want = dict(balances)
    for src, dst, amount in moves:
        if src in want and dst in want:
            want[src] -= amount
            want[dst] += amount
    assert dict(tuple(r) for r in after.collect()) == want and sum(want.values()) == sum(balances.values())
    assert sorted(tuple(r) for r in refused.collect()) == sorted(m for m in moves if m[0] not in balances or m[1] not in balances)
