"""Random counts (made up by hypothesis): the two-step dense rank equals a direct dense rank."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pantry.operators.topk import dense_rank_desc


def _dense(values):
    order = sorted(set(values), reverse=True)
    return {v: order.index(v) + 1 for v in order}


@settings(max_examples=10, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(1, 6)), min_size=1, max_size=40))
def test_two_step_dense_rank(spark, rows):
    data = [(f"g{i}", part, n) for i, (part, n) in enumerate(rows)]
    df = spark.createDataFrame(data, "name string, part string, n long")
    overall = {r.name: r.rank for r in dense_rank_desc(df, "n", "rank").collect()}
    ranks = _dense([n for _, _, n in data])
    assert overall == {name: ranks[n] for name, _, n in data}
    within = {r.name: r.rank for r in dense_rank_desc(df, "n", "rank", partition=["part"]).collect()}
    want = {}
    for part in {p for _, p, _ in data}:
        members = [(name, n) for name, p, n in data if p == part]
        r = _dense([n for _, n in members])
        want.update({name: r[n] for name, n in members})
    assert within == want


@settings(max_examples=10, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-3, 5)), min_size=0, max_size=30))
def test_top_with_ties_keeps_every_maximum(spark, values):
    from pantry.operators.topk import top_with_ties

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "g int, v long")
    got = sorted(r.g for r in top_with_ties(df, "v").collect())
    known = [v for v in values if v is not None]
    want = sorted(i for i, v in enumerate(values) if known and v == max(known))
    assert got == want
