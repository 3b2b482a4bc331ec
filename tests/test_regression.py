"""Least-squares jobs against numpy on the same rows."""

from __future__ import annotations

import math

import numpy as np
from oracle_compare import run_sql

from marquee.operators import regression
from marquee.plans import listings


def _design(rows, levels, numeric):
    out = []
    for r in rows:
        x = []
        for c, lv in levels.items():
            x += [1.0 if r[c] == v else 0.0 for v in lv[:-1]]
        x += [float(r[c]) for c in numeric]
        out.append(x)
    return np.array(out)


def test_predictions_match_numpy_least_squares(spark, medium_dir):
    split = listings._complete_split(spark, medium_dir)
    train = [r.asDict() for r in split.where("side = 'train'").collect()]
    test = [r.asDict() for r in split.where("side = 'test'").collect()]
    texts = listings.CATEGORY_COLUMNS
    levels = {}
    for c in texts:
        counts = {}
        for r in train:
            counts[r[c]] = counts.get(r[c], 0) + 1
        levels[c] = sorted(counts, key=lambda v: (-counts[v], v))
    numeric = listings.NUMERIC_FEATURES
    x = _design(train, levels, numeric)
    y = np.array([r["price"] for r in train])
    coef, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)
    seen = [r for r in test if all(r[c] in levels[c] for c in texts)]
    want = {r["listing_id"]: float(coef[0] + _design([r], levels, numeric)[0] @ coef[1:]) for r in seen}
    got = {r["listing_id"]: r["prediction"] for r in listings.listing_price_predictions(spark, medium_dir).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-6, abs_tol=1e-4)


def test_line_fit_constant_feature_gives_null_slope(spark):
    df = spark.createDataFrame([(1.0, 3.0), (1.0, 5.0)], "bedrooms double, price double")
    row = regression.line_fit(df, "bedrooms").first()
    assert row["n_rows"] == 2 and row["slope"] is None


def test_study_reports_both_models(spark, medium_dir):
    study = {(r["model"], r["metric"]): r["value"] for r in listings.listing_price_study(spark, medium_dir).collect()}
    assert set(study) == {("bedrooms", m) for m in ("slope", "intercept", "rmse", "r2", "n_train", "n_test")} | {
        ("all_features", m) for m in ("rmse", "r2", "n_train", "n_test")}
    # The all-feature rows are the complete rows only, a subset of the bedrooms rows.
    assert study[("all_features", "n_test")] <= study[("bedrooms", "n_test")]
    assert study[("all_features", "n_train")] <= study[("bedrooms", "n_train")]
    assert study[("bedrooms", "r2")] <= 1.0 and study[("all_features", "r2")] <= 1.0
    # Both models' errors again, from the rows themselves.
    want = {(r[0], r[1]): r[2] for r in run_sql(medium_dir, listings.LISTING_PRICE_STUDY_BEDROOMS_SQL)}
    scored = np.array([(r["price"], r["prediction"]) for r in listings.listing_price_predictions(spark, medium_dir).collect()])
    squared = np.mean((scored[:, 0] - scored[:, 1]) ** 2)
    want |= {("all_features", "rmse"): math.sqrt(squared), ("all_features", "r2"): 1 - squared / np.var(scored[:, 0]),
             ("all_features", "n_test"): len(scored)}
    for key, value in want.items():
        assert math.isclose(study[key], value, rel_tol=1e-6), key
    line = listings.display_line(listings.listing_price_study(spark, medium_dir))
    assert line.startswith("price = ") and "* bedrooms +" in line
