"""Tip model: the quality laws, exact attribution sums, tuning, export and JSON scoring."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from ridelake.plans import tip_model as tm
from ridelake.sources.tables import read_trips


@pytest.fixture(scope="module")
def prepared(spark, mid_dir):
    model = tm.trained_model(spark, mid_dir)
    data = tm.with_split(tm.training_input(tm.tip_feature_table(read_trips(spark, mid_dir, "yellow"))))
    return model, data


def test_split_laws(spark, mid_dir, prepared):
    metrics = {r.split: r for r in tm.run_tip_model_train(spark, mid_dir).collect()}
    total = tm.training_input(tm.tip_feature_table(read_trips(spark, mid_dir, "yellow"))).count()
    assert metrics["train"].rows + metrics["eval"].rows == total
    ev = metrics["eval"]
    assert ev.mean_absolute_error <= 0.8 * ev.baseline_mean_absolute_error
    assert ev.r2 >= 0.25


def test_split_is_deterministic_by_content(spark, prepared):
    _, data = prepared
    dup = data.limit(50).unionByName(data.limit(50))
    assert dup.groupBy(*tm.INPUT_COLUMNS).agg(F.countDistinct("split").alias("n")).filter("n > 1").count() == 0


def test_evaluation_follows_its_formulas(spark, mid_dir, prepared):
    model, data = prepared
    got = tm.run_tip_model_evaluate(spark, mid_dir).first()
    pdf = tm.predict(model, data.drop("split"), "p").select(tm.LABEL, "p").toPandas()
    err = pdf[tm.LABEL] - pdf["p"]
    var_y = pdf[tm.LABEL].var(ddof=0)
    assert math.isclose(got.mean_absolute_error, err.abs().mean(), rel_tol=1e-9)
    assert math.isclose(got.mean_squared_error, (err ** 2).mean(), rel_tol=1e-9)
    assert math.isclose(got.median_absolute_error, err.abs().median(), rel_tol=1e-9)
    assert math.isclose(got.r2_score, 1 - (err ** 2).mean() / var_y, rel_tol=1e-9)
    assert math.isclose(got.explained_variance, 1 - err.var(ddof=0) / var_y, rel_tol=1e-9)
    assert got.r2_score >= 0.25
    assert got.mean_absolute_error < (pdf[tm.LABEL] - pdf[tm.LABEL].mean()).abs().mean()


def test_predictions_are_complete_and_repeatable(spark, mid_dir):
    pred = tm.run_tip_predict(spark, mid_dir)
    assert pred.filter("predicted_tip_amount IS NULL").count() == 0
    same = pred.groupBy(*tm.FEATURE_COLUMNS).agg(F.countDistinct("predicted_tip_amount").alias("n"))
    assert same.filter("n > 1").count() == 0


def test_top_three_are_the_largest(spark, mid_dir):
    model = tm.trained_model(spark, mid_dir)
    data = tm.with_split(tm.training_input(tm.tip_feature_table(read_trips(spark, mid_dir, "yellow"))))
    train = data.filter("split = 'train'").select(*tm.INPUT_COLUMNS)
    sample = data.select(*tm.INPUT_COLUMNS).limit(300)
    top3 = tm.explain(model, sample, train).collect()
    every = tm.explain(model, sample, train, top_k=7).collect()
    assert len({r.baseline_prediction_value for r in top3}) == 1
    for three, seven in zip(top3, every):
        assert len(three.top_feature_attributions) == 3
        assert [a.feature for a in three.top_feature_attributions] == \
            [a.feature for a in seven.top_feature_attributions[:3]]
        rest = [abs(a.attribution) for a in seven.top_feature_attributions[3:]]
        assert min(abs(a.attribution) for a in three.top_feature_attributions) >= max(rest)


def test_all_attributions_sum_to_prediction_minus_baseline(spark, mid_dir):
    model = tm.trained_model(spark, mid_dir)
    data = tm.with_split(tm.training_input(tm.tip_feature_table(read_trips(spark, mid_dir, "yellow"))))
    train = data.filter("split = 'train'").select(*tm.INPUT_COLUMNS)
    explained = tm.explain(model, data.select(*tm.INPUT_COLUMNS).limit(200), train, top_k=7).collect()
    for r in explained:
        total = sum(a.attribution for a in r.top_feature_attributions)
        assert math.isclose(total, r.predicted_tip_amount - r.baseline_prediction_value, abs_tol=1e-9)


def test_tuning_marks_one_best(spark, mid_dir):
    rows = tm.run_tip_model_tune(spark, mid_dir).collect()
    assert [r.trial_id for r in rows] == [1, 2, 3, 4, 5]
    assert all(0 <= r.l1_reg <= 20 and r.l2_reg in (0.0, 0.1, 1.0, 10.0) for r in rows)
    best = [r for r in rows if r.is_optimal]
    assert len(best) == 1
    assert best[0].eval_mean_squared_error == min(r.eval_mean_squared_error for r in rows)


def test_jobs_load_the_kept_models(spark, mid_dir, monkeypatch):
    tm.run_tip_model_train(spark, mid_dir)
    trials = tm.run_tip_model_tune(spark, mid_dir)

    def no_training(*_):
        raise AssertionError("a model is in service")

    monkeypatch.setattr(tm, "fit", no_training)
    assert tm.run_tip_predict(spark, mid_dir).where("predicted_tip_amount is not null").count() > 0
    assert tm.run_tip_model_evaluate(spark, mid_dir).count() == 1
    best = trials.where("is_optimal").first()
    _, settings = tm.tuned_model(spark, mid_dir)
    assert settings == {k: best[k] for k in ("l1_reg", "l2_reg", "eval_mean_squared_error")}


def test_export_reloads_identically_and_keeps_versions(spark, mid_dir, scratch_dir):
    out = tm.run_tip_model_export(spark, mid_dir, folder=scratch_dir)
    assert out.filter("abs(predicted_before - predicted_after) > 1e-12 * abs(predicted_before)").count() == 0
    tm.run_tip_model_export(spark, mid_dir, folder=scratch_dir)
    assert tm.next_version(spark, scratch_dir) == 3


def test_json_requests_score_like_the_model(spark, mid_dir, prepared):
    model, data = prepared
    features = data.select(*tm.FEATURE_COLUMNS).limit(5).collect()
    docs = [(1, json.dumps({"instances": [r.asDict() for r in features]})),
            (2, '{"instances": [ {"passenger_count": 1'),  # made-up malformed request
            (3, '{"rows": []}')]
    requests = spark.createDataFrame(docs, "request_id long, body string")
    scored, malformed = tm.score_requests(model, requests)
    got = sorted((r.request_id, r.instance_index, r.predicted_tip_amount) for r in scored.collect())
    assert [g[:2] for g in got] == [(1, i) for i in range(5)]
    direct = tm.predict(model, spark.createDataFrame(features).withColumn(tm.LABEL, F.lit(None).cast("double")))
    for g, d in zip(got, direct.collect()):
        assert math.isclose(g[2], d.predicted_tip_amount, rel_tol=1e-12, abs_tol=1e-12)
    assert sorted(r.request_id for r in malformed.collect()) == [2, 3]


def test_feature_info_reports_every_feature(spark, mid_dir):
    rows = {r.input: r for r in tm.run_tip_feature_info(spark, mid_dir).collect()}
    assert set(rows) == set(tm.FEATURE_COLUMNS)
    assert rows["payment_type"].category_count > 0 and rows["payment_type"].mean is None
    assert rows["fare_amount"].category_count is None and rows["fare_amount"].median is not None
