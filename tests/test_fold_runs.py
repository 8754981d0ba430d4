"""Consecutive folds are distributed to tasks as a single row (a run), because their windows mostly overlap."""

import pytest

from barweave.models import walk_forward
from barweave.models.folds import FoldPlan
from barweave.models.trees import RandomForest
from barweave.models.walk_forward import WalkForward
from tests.support import day

PLAN = FoldPlan(window=16, step=2, gap=1)
ROWS = {"LONG": 400, "ODD": 22, "SHORT": 17}


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (ticker, day(index), float(index))
        for ticker, count in ROWS.items()
        for index in range(count)
    ]
    return WalkForward(
        spark.createDataFrame(rows, ["ticker", "date", "y"]), PLAN, ["y"], "y"
    )


def test_run_stores_overlapping_fold_rows_once(training):
    runs = training.runs(8).where("ticker = 'LONG'").collect()
    assert sorted(fold for run in runs for fold in run.folds) == list(range(192))
    assert all(
        run.cells[::2] == list(range(2 * run.first, min(2 * run.first + 33, 400)))
        for run in runs
    )


@pytest.mark.parametrize("wanted", [None, [3, 4, *range(50, 200)]], ids=["all", "some"])
def test_distributed_runs_unpack_to_per_fold_rows(spark, training, monkeypatch, wanted):
    monkeypatch.setattr(walk_forward, "_RUNS_PER_TASK", 1)
    fold_keys = [(ticker, fold) for ticker in ROWS for fold in wanted or ()]
    due_folds = wanted and spark.createDataFrame(fold_keys, "ticker string, fold int")
    assert sorted(
        map(tuple, training.samples_for([RandomForest()], due_folds).collect())
    ) == [
        (
            ticker,
            fold,
            [day(index) for index in indices[17:]],
            sorted([*indices, *indices]),
            day(indices[17]),
        )
        for ticker, count in ROWS.items()
        for fold in wanted or range(count)
        if len(indices := range(2 * fold, min(2 * fold + 19, count))) > 17
    ]
