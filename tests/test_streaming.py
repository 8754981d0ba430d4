"""Test that streaming jobs match batch results regardless of micro-batch boundaries, restarts and replays."""

import os
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest

from barweave.functions.checks import SchemaError
from barweave.plans.market_models import train_pooled_ridge
from barweave.queries import streams, streams_sql
from barweave.sources.tables import (
    BOOKED_FILLS,
    FEATURE_ROWS,
    FORECAST_ROWS,
    PRICE_BARS,
)
from barweave.streaming import bars, fills, forecasts, macd
from barweave.streaming.runner import Pace
from tests.support import assert_same_rows, collect_dicts, run_sql


def run_with_restart(job, arrow_table, base_dir):
    """Stream two thirds of the rows, delete the last commit to force a replay, then restart with the rest."""
    landing_dir = base_dir / "landing"
    output_dir = base_dir / "output"
    landing_dir.mkdir()
    batches = [
        arrow_table.take(indices)
        for indices in np.array_split(np.arange(len(arrow_table)), 3)
    ]

    def write_batches_and_run(*batch_ids):
        for batch_id in batch_ids:
            pq.write_table(batches[batch_id], landing_dir / f"{batch_id}.parquet")
            os.utime(landing_dir / f"{batch_id}.parquet", (batch_id + 1, batch_id + 1))
        return job(
            str(landing_dir), output=str(output_dir), pace=Pace(files_per_batch=1)
        )

    write_batches_and_run(0, 1)
    (commits_dir,) = output_dir.glob("*_checkpoint/commits")
    (commits_dir / "1").unlink()
    (commits_dir / ".1.crc").unlink(missing_ok=True)
    return write_batches_and_run(2)


@pytest.mark.parametrize(
    ("job", "table", "sql", "key"),
    [
        (
            bars.stream_current_bars,
            PRICE_BARS,
            streams_sql.STREAM_CURRENT_BARS,
            "ticker date",
        ),
        (
            bars.stream_latest_indicators,
            PRICE_BARS,
            streams_sql.STREAM_LATEST_INDICATORS,
            "ticker",
        ),
        (
            bars.stream_load_monitor,
            PRICE_BARS,
            streams_sql.STREAM_LOAD_MONITOR,
            "landed_on",
        ),
        (
            forecasts.stream_signals,
            FORECAST_ROWS,
            streams_sql.STREAM_SIGNALS,
            "ticker date",
        ),
        (
            fills.stream_positions,
            BOOKED_FILLS,
            streams_sql.STREAM_POSITIONS,
            "strategy ticker",
        ),
    ],
    ids=["bars", "board", "monitor", "signals", "positions"],
)
def test_handles_out_of_order_rows(spark, odd_market, tmp_path, job, table, sql, key):
    result = run_with_restart(
        partial(job, spark), pq.read_table(table.path_in(odd_market)), tmp_path
    )
    assert_same_rows(result, run_sql(sql, odd_market), key.split())


def test_macd_state_persists_across_micro_batches(spark, odd_market, tmp_path):
    sort_keys = [(name, "ascending") for name in ("loaded_at", "load_id", "date")]
    sorted_bars = pq.read_table(PRICE_BARS.path_in(odd_market)).sort_by(sort_keys)
    result = run_with_restart(partial(macd.stream_macd, spark), sorted_bars, tmp_path)
    assert_same_rows(result, run_sql(streams_sql.STREAM_MACD, odd_market), ["ticker"])


def test_metrics_count_each_forecast_exactly_once_with_rocksdb_state_store(
    spark, odd_market, tmp_path
):
    job = partial(
        forecasts.stream_model_metrics, spark, bars=PRICE_BARS.path_in(odd_market)
    )
    result = run_with_restart(
        job, pq.read_table(FORECAST_ROWS.path_in(odd_market)), tmp_path
    )
    assert_same_rows(
        result,
        run_sql(streams_sql.STREAM_MODEL_METRICS, odd_market),
        ["month", "model"],
    )
    assert "RocksDB" in next(tmp_path.glob("output/*_checkpoint/offsets/0")).read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_restated_features_are_rescored(spark, odd_market, tmp_path):
    features_path = FEATURE_ROWS.path_in(odd_market)
    job = partial(forecasts.stream_ridge_scoring, spark, trained=str(tmp_path))
    with pytest.raises(FileNotFoundError):
        job(features_path, output=str(tmp_path))
    train_pooled_ridge(spark, features_path, str(tmp_path))
    result = run_with_restart(job, pq.read_table(features_path), tmp_path)
    assert_same_rows(
        result,
        collect_dicts(streams.stream_ridge_scoring(spark, odd_market)),
        ["ticker", "date"],
    )


def test_stream_accepts_empty_source_and_rejects_schema_mismatch(
    spark, odd_market, tmp_path
):
    (tmp_path / "landing").mkdir()
    assert bars.stream_current_bars(
        spark, str(tmp_path / "landing"), str(tmp_path / "output")
    ).isEmpty()
    with pytest.raises(SchemaError, match="load_id"):
        bars.stream_current_bars(
            spark, BOOKED_FILLS.path_in(odd_market), str(tmp_path / "output")
        )
