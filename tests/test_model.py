"""Breach-model operators: exact split, evaluators and tree attributions."""

import datetime as dt
import itertools
import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from failwatch import jobs
from failwatch.operators import  model
from failwatch.plans.early_warning import  split_by_time

from rows import fails


def _tree_nodes():
    # Depth-3 tree over features 0..2 that reuses feature 0 on one path.
    return [
        {"id": 0, "prediction": 0.0, "cover": 100.0, "left": 1, "right": 2, "feature": 0, "threshold": 0.5},
        {"id": 1, "prediction": 0.0, "cover": 60.0, "left": 3, "right": 4, "feature": 1, "threshold": 1.5},
        {"id": 2, "prediction": 0.0, "cover": 40.0, "left": 5, "right": 6, "feature": 0, "threshold": 2.0},
        {"id": 3, "prediction": 1.0, "cover": 20.0, "left": -1, "right": -1, "feature": -1, "threshold": 0.0},
        {"id": 4, "prediction": -2.0, "cover": 40.0, "left": -1, "right": -1, "feature": -1, "threshold": 0.0},
        {"id": 5, "prediction": 3.0, "cover": 30.0, "left": 7, "right": 8, "feature": 2, "threshold": 0.0},
        {"id": 6, "prediction": 0.5, "cover": 10.0, "left": -1, "right": -1, "feature": -1, "threshold": 0.0},
        {"id": 7, "prediction": 4.0, "cover": 10.0, "left": -1, "right": -1, "feature": -1, "threshold": 0.0},
        {"id": 8, "prediction": 2.5, "cover": 20.0, "left": -1, "right": -1, "feature": -1, "threshold": 0.0},
    ]


def _cond_expectation(nodes, x, known):
    by_id = {n["id"]: n for n in nodes}

    def walk(n):
        if n["left"] < 0:
            return n["prediction"]
        left, right = by_id[n["left"]], by_id[n["right"]]
        if n["feature"] in known:
            return walk(left if x[n["feature"]] <= n["threshold"] else right)
        return (left["cover"] * walk(left) + right["cover"] * walk(right)) / n["cover"]

    return walk(by_id[0])


def _brute_shapley(nodes, x, m):
    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for r in range(m):
            for s in itertools.combinations(others, r):
                w = math.factorial(r) * math.factorial(m - r - 1) / math.factorial(m)
                phi[i] += w * (_cond_expectation(nodes, x, set(s) | {i}) - _cond_expectation(nodes, x, set(s)))
    return phi


def _synthetic(spark, n=400):
    # Made-up rows for the test: breach depends on the cutover flag and shares.
    rng = np.random.default_rng(7)
    rows = []
    for _ in range(n):
        post = int(rng.integers(0, 2))
        shares = float(rng.uniform(0, 12))
        label = int(rng.uniform() < (0.5 if post == 0 else 0.1) + (0.2 if shares > 9 else 0.0))
        rows.append((float(rng.uniform(0, 5)), float(rng.uniform(5, 15)), shares, int(rng.integers(1, 8)),
                     float(rng.uniform(1, 90)), int(rng.integers(0, 8)), int(rng.integers(0, 10)),
                     int(rng.integers(0, 5)), None if rng.uniform() < 0.05 else int(rng.integers(0, 7)),
                     int(rng.integers(0, 2)), post, 0.95 if post else 1.0, label))
    schema = ", ".join(f"{f} {'double' if f in ('fail_rate_pct', 'log_fail_value', 'log_quantity', 'price_usd', 'regime_base_mult') else 'int'}"
                       for f in model.FEATURES) + ", slo_breach int"
    return spark.createDataFrame(rows, schema)


def test_stratified_split_is_exact_per_class_and_repeatable(spark):
    rows = _synthetic(spark, 1000)
    rows = rows.unionByName(rows.limit(30))  # repeated rows may fall on either side
    marked = model.stratified_split(rows, 0.2, 42)
    got = {r["slo_breach"]: (r["rows"], r["test_rows"]) for r in model.split_summary(marked).collect()}
    for label, (n, k) in got.items():
        assert k == math.floor(0.2 * n + 0.5)
    again = model.split_summary(model.stratified_split(rows.repartition(7), 0.2, 42)).collect()
    assert {r["slo_breach"]: (r["rows"], r["test_rows"]) for r in again} == got


def test_auc_counts_ties_half(spark):
    scored = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, score double")
    assert model.roc_auc(scored).first()["auc"] == pytest.approx(0.875)


def test_roc_curve_laws(spark):
    rows = _synthetic(spark, 300)
    curve = model.roc_curve(model.standin_scores(rows)).orderBy(F.col("threshold").desc()).collect()
    fpr = [r["fpr"] for r in curve]
    tpr = [r["tpr"] for r in curve]
    assert fpr == sorted(fpr) and tpr == sorted(tpr)
    assert fpr[-1] == 1.0 and tpr[-1] == 1.0


def test_classification_report_zero_divisors(spark):
    preds = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    rep = {r["class"]: r for r in model.classification_report(preds).collect()}
    assert rep[1]["precision"] == 0.0 and rep[1]["recall"] == 0.0 and rep[1]["f1"] == 0.0
    assert rep[0]["precision"] == 1.0 and rep[0]["support"] == 2


def test_auc_of_very_large_classes(spark, monkeypatch):
    """Four billion rows a class: the counts are given, their product leaves 64 bits."""
    n = 4_000_000_000
    counts = spark.createDataFrame([(0.9, n, 0), (0.5, 0, n), (0.1, n, n)], "threshold double, pos long, neg long")
    monkeypatch.setattr(model, "_score_counts", lambda scored, score: counts)
    got = model.roc_auc(counts).first()
    # Of the four pairings of groups two are in order, one is tied and one is not in order.
    assert abs(got.auc - 2.5 / 4) < 1e-9 and got.positives == 2 * n


def test_split_marks_are_written(spark, sf001, tmp_path):
    from failwatch import jobs

    summary = {r.slo_breach: r.test_rows for r in jobs.stratified_split(spark, sf001, str(tmp_path)).collect()}
    marked = spark.read.parquet(str(tmp_path / "breach-split"))
    assert {r.slo_breach: r["count"] for r in marked.where("is_test = 1").groupBy("slo_breach").count().collect()} == summary


def test_recall_cutoffs_worked_by_hand(spark):
    scored = spark.createDataFrame([(1, 0.9), (0, 0.8), (1, 0.6), (0, 0.2)], "label int, score double")
    got = {r.min_recall_pct: tuple(r[1:]) for r in model.recall_cutoffs(scored).collect()}
    assert list(got) == list(model.RECALL_TARGETS)
    assert got[50] == (4, 2, 0.9, 1, 1, 0.5, 1.0) and got[60] == got[95] == (4, 2, 0.6, 3, 2, 1.0, pytest.approx(2 / 3))
    tied = scored.unionByName(spark.createDataFrame([(0, 0.9), (0, 0.9)], scored.schema))
    assert model.recall_cutoffs(tied, (50,)).first()["alerts"] == 3
    nothing = (None,) * 5
    assert tuple(model.recall_cutoffs(scored.where("label = 0"), (80,)).first()) == (80, 2, 0, *nothing)
    assert tuple(model.recall_cutoffs(scored.limit(0), (80,)).first()) == (80, 0, 0, *nothing)


def test_early_warning_needs_history(spark):
    with pytest.raises(ValueError):
        split_by_time(fails(spark, [{}]))
    past, later, newest = split_by_time(fails(spark, [dict(settlement_date=dt.date(2024, 2, d)) for d in range(1, 11)] + [{}]))
    assert (past.count(), later.count(), newest.count()) == (8, 2, 1)


def test_explanations_add_up_to_the_probability(spark, sf001, tmp_path):
    got = jobs.breach_explanation_by_trade(spark, sf001, str(tmp_path)).collect()
    marked = spark.read.parquet(str(tmp_path / "split")).where("is_test = 1")
    assert len(got) == marked.count() and len({r.baseline for r in got}) == 1
    for r in got:
        assert [(c.feature, c.label) for c in r.contributions] == list(zip(model.FEATURES, model.FEATURE_LABELS))
        assert r.baseline + sum(c.contribution for c in r.contributions) == pytest.approx(math.log(r.probability / (1 - r.probability)), abs=1e-6)


def test_feature_drift_worked_by_hand(spark):
    """January has prices 1 and 2, February 2 and NULL, March only rows like the four before it."""
    base = {f: 1.0 for f in model.FEATURES}
    rows = [dict(base, settlement_date=dt.date(2024, m, 5), price_usd=p, sector_enc=s) for m, p, s in (
        (1, 1.0, 0.0), (1, 2.0, 1.0), (2, 2.0, 1.0), (2, None, None), (3, 1.0, 0.0), (3, 2.0, 1.0), (3, 2.0, 1.0), (3, None, None))]
    frame = spark.createDataFrame(rows, ", ".join(["settlement_date date"] + [f"{f} double" for f in model.FEATURES]))
    got = {(r.month_start.month, r.feature): r for r in model.feature_drift(frame).collect()}
    assert len(got) == 24 and (got[3, "price_usd"].month_rows, got[3, "price_usd"].earlier_rows) == (4, 4)
    # February: half of the values are NULL, which is least, against none; shares of sectors 0, 1 and NULL move by 1/2, 0 and 1/2.
    assert got[2, "price_usd"].drift == 0.5 and got[2, "sector_enc"].drift == 0.5
    assert all(r.drift == 0 for (m, f), r in got.items() if m == 3 or f not in ("price_usd", "sector_enc"))
    assert model.feature_drift(frame.where("month(settlement_date) = 1")).collect() == []
