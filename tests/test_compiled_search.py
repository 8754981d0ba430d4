"""Tests that tree learners use the compiled Java grid search and that it matches the Python fallback."""

import os
import re
import subprocess
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from barweave import storage
from barweave.models import compiled
from barweave.models.folds import FOLD_KEY, FoldPlan
from barweave.models.ridge import Ridge
from barweave.models.trees import BoostedTrees, RandomForest
from barweave.models.walk_forward import WalkForward
from barweave.queries import training as queries
from tests.support import day

PLAN = FoldPlan(window=300, step=20, gap=3)
LEARNERS = [Ridge(), RandomForest(), BoostedTrees()]


@pytest.fixture(scope="module")
def training(spark):
    """Walk-forward data with two folds per ticker and continuous, tied, negated and constant features."""
    rng, rows = np.random.default_rng(0), []
    for ticker in ("PLAIN", "FLAT", "HUGE", "INFINITE"):
        continuous = rng.normal(size=330)
        tied = rng.integers(-2, 3, 330) * rng.choice([-1.0, 1.0], 330)
        labels = (continuous * (tied > 0) + rng.normal(0, 0.5, 330)) * {
            "FLAT": 0,
            "HUGE": 1e200,
        }.get(ticker, 1)
        if ticker == "INFINITE":
            continuous[[5, 327]] = np.inf
        matrix = np.column_stack([continuous, tied, -continuous, np.ones(330), labels])
        rows += [
            (ticker, day(offset), *values)
            for offset, values in enumerate(matrix.tolist())
        ]
    return WalkForward(
        spark.createDataFrame(rows, ["ticker", "date", *"abcd", "y"]),
        PLAN,
        list("abcd"),
        "y",
    )


def is_compiled(fits, capsys):
    fits.explain()
    return "barweave_" in capsys.readouterr().out


def assert_compiled_matches_fallback(fit_fn, monkeypatch, capsys, keys=FOLD_KEY):
    """Assert that ``fit_fn()`` gives identical rows with and without a Java compiler, and return the rows."""
    java_df = fit_fn()
    monkeypatch.setattr(compiled, "_jar", lambda *_: None)
    python_df = fit_fn()
    assert is_compiled(java_df, capsys) and not is_compiled(python_df, capsys)
    actual, expected = (
        sorted(df.collect(), key=lambda row: [row[key] for key in keys])
        for df in (java_df, python_df)
    )
    assert actual == expected
    return actual


def test_java_forest_search_matches_python(training, monkeypatch, capsys):
    fits = assert_compiled_matches_fallback(
        lambda: training.fit([RandomForest()]), monkeypatch, capsys
    )
    assert [fit.rf.status for fit in fits] == ["tuned"] * 2 + ["default"] * 2 + [
        "failed"
    ] + ["tuned"] * 3


def test_subclasses_and_unsupported_grids_fall_back_to_python(training, capsys):
    class CustomForest(RandomForest):
        pass

    for learner in (
        CustomForest(),
        RandomForest(grid={}),
        RandomForest(grid={"trees": (5,)}),
    ):
        assert not is_compiled(training.fit([learner]), capsys)


def test_missing_compiler_is_logged_without_raising(tmp_path, caplog):
    assert compiled._jar(str(tmp_path), "") is None and "tuned in Python" in caplog.text


@pytest.mark.parametrize(
    "learner",
    [BoostedTrees(), BoostedTrees(learning_rate=0.3, min_leaf=10, max_bins=4)],
)
def test_java_boosting_search_matches_python(training, monkeypatch, capsys, learner):
    fits = assert_compiled_matches_fallback(
        lambda: training.fit([learner]), monkeypatch, capsys
    )
    assert [fit.hgb.status for fit in fits] == ["tuned"] * 2 + ["default"] * 2 + [
        "failed"
    ] + ["tuned"] * 3


def test_boosting_falls_back_to_python_when_trees_can_reach_max_leaves(
    training, capsys
):
    assert not is_compiled(training.fit([BoostedTrees(max_leaves=8)]), capsys)


@pytest.fixture
def searches_run(monkeypatch, capsys):
    """Return a function that lists the Java searches in the query plans of all tables written so far."""
    original_writer = storage.parquet_writer

    def spy_writer(df):
        df.explain()
        return original_writer(df)

    monkeypatch.setattr(storage, "parquet_writer", spy_writer)
    return lambda: re.findall(r"barweave_([a-z]+)search\(", capsys.readouterr().out)


def test_model_store_runs_each_java_search_once_and_scoring_runs_none(
    spark, odd_market, searches_run
):
    queries.score_new_days_job(spark, odd_market)
    assert searches_run() == ["forest", "boosting"]


def test_training_job_runs_each_java_search_once_in_new_session(
    spark, odd_market, searches_run
):
    queries.train_models_job(spark.newSession(), odd_market)
    assert searches_run() == ["forest", "boosting"]


def test_split_reuse_across_min_leaf_values_matches_python(
    training, monkeypatch, capsys
):
    learner = RandomForest(
        grid={"trees": (7, 3), "max_depth": (1, 30), "min_leaf": (9, 1, 4, 200)}
    )
    assert_compiled_matches_fallback(
        lambda: training.fit([learner]), monkeypatch, capsys
    )


STUMP_PEAKS_JAVA_SOURCE = """
package barweave;

class Peaks {
    static Object field(Object owner, String name) throws Exception {
        var field = owner.getClass().getDeclaredField(name);
        field.setAccessible(true);
        return field.get(owner);
    }

    public static void main(String[] arguments) throws Exception {
        double[][] keys = {{0, 0, 0, 0, 1, 1, 1, 1}, {0, 0, 1, 1, 1, 1, 1, 1}};
        int[] rows = {0, 1, 2, 3, 4, 5, 6, 7};
        TreeGrower grower = new TreeGrower(keys, new int[][] {rows, rows}, (input, lower, upper) -> lower);
        grower.draw(new byte[] {1, 1, 1, 1, 1, 1, 1, 1}, 0);
        grower.grow(new double[] {1, 1, -1, -1, 1, 1, -1, -1}, 1, 1);
        for (double peak : (double[]) field(field(grower, "finder"), "peaks")) {
            System.out.println(peak);
        }
    }
}
"""


def test_gain_between_tied_feature_values_does_not_trigger_exact_scan(spark, tmp_path):
    jdk_bin = Path(spark._jvm.java.lang.System.getProperty("java.home"), "bin")
    classpath = f"{compiled.build_jar(spark)}{os.pathsep}{tmp_path}"
    source = tmp_path / "Peaks.java"
    source.write_text(STUMP_PEAKS_JAVA_SOURCE)
    subprocess.run(
        [jdk_bin / "javac", "-cp", classpath, "-d", tmp_path, source], check=True
    )
    noise_gain, signal_gain = map(
        float,
        subprocess.check_output(
            [jdk_bin / "java", "-cp", classpath, "barweave.Peaks"]
        ).split(),
    )
    assert noise_gain == 0 < signal_gain


def test_windows_over_java_size_limit_fall_back_to_python(training, capsys):
    fits = (
        replace(training, plan=FoldPlan(window)).fit([BoostedTrees(max_leaves=32)])
        for window in (32_767, 32_768)
    )
    assert [is_compiled(df, capsys) for df in fits] == [True, False]
