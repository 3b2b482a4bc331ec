"""Ranking metrics and list-building operators against plain Python on generated input."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee.operators import ratings

lists = st.lists(
    st.tuples(st.lists(st.integers(0, 30), max_size=25, unique=True),
              st.lists(st.integers(0, 30), max_size=12, unique=True)),
    min_size=1, max_size=8)


def _python_metrics(rows, k):
    ps, aps, ndcgs = [], [], []
    for pred, rel in rows:
        d = set(rel)
        ps.append(sum(1 for x in pred[:k] if x in d) / k)
        hits, total = 0, 0.0
        for i, x in enumerate(pred, 1):
            if x in d:
                hits += 1
                total += hits / i
        aps.append(total / len(d) if d else 0.0)
        dcg = sum(1 / math.log2(i + 1) for i, x in enumerate(pred[:k], 1) if x in d)
        ideal = sum(1 / math.log2(i + 1) for i in range(1, min(len(d), k) + 1))
        ndcgs.append(dcg / ideal if d else 0.0)
    n = len(rows)
    return {"precision_at_k": sum(ps) / n, "mean_average_precision": sum(aps) / n, "ndcg_at_k": sum(ndcgs) / n}


pairs = st.lists(st.tuples(st.integers(1, 6), st.integers(1, 9),
                           st.one_of(st.none(), st.sampled_from([0.5, 1.0, 2.5, 3.0, 4.5, 5.0]))),
                 min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=pairs)
def test_user_lists_match_python(spark, rows):
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    ranked = {r["user_id"]: list(r["movies"]) for r in ratings.user_ranked_movie_lists(df).collect()}
    sets = {r["user_id"]: (list(r["movies"]), r["n_movies"]) for r in ratings.user_rated_movie_sets(df).collect()}
    relevant = {r["user_id"]: list(r["relevant"]) for r in ratings.relevant_items(df).collect()}
    want_ranked, want_sets, want_rel = {}, {}, {}
    for u, m, r in rows:
        want_sets.setdefault(u, set()).add(m)
        if r is not None:
            want_ranked.setdefault(u, []).append((-r, m))
            if r > 2.5:
                want_rel.setdefault(u, set()).add(m)
    assert ranked == {u: [m for _, m in sorted(v)] for u, v in want_ranked.items()}
    assert sets == {u: (sorted(v), len(v)) for u, v in want_sets.items()}
    assert relevant == {u: sorted(v) for u, v in want_rel.items()}
