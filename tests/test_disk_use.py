"""A panel is many times larger than its source bars, so jobs must avoid unnecessary panel shuffles and writes."""

import re
from collections import Counter

import pytest

from barweave import storage
from barweave.defaults import BAR_KEY
from barweave.operators.ordering import MAX_GROUP_ROWS_SETTING
from barweave.operators.versions import get_latest_bars, repartition_by_ticker
from barweave.plans.refresh_indicators import refresh_indicators
from barweave.sources.keyed_table import KeyedTable
from barweave.sources.tables import FEATURE_ROWS, PRICE_BARS, WATCHLISTS
from tests.support import (
    assert_same_rows,
    make_bar,
    random_bars,
    collect_dicts,
    write_rows,
)

# Rows with a date column and at least this many columns are treated as panel rows.
WIDE = 19


@pytest.fixture
def bars(tmp_path):
    write_rows(
        PRICE_BARS, random_bars("ABC", -620, 60), tmp_path / "bars" / "history.parquet"
    )
    return str(tmp_path / "bars")


@pytest.fixture
def moves(monkeypatch, capsys, settings):
    """Return a function that counts the writes and shuffles of wide rows since its last call.

    Automatic broadcast joins are disabled so that the plans match those of very large tables.
    """
    settings(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 11}
    )
    original_writer = storage.parquet_writer
    operations = []

    def spy_writer(df):
        df.explain("formatted")
        shuffle_widths = re.findall(
            r"\) Exchange\nInput \[(\d+)\]: .*\bdate#", capsys.readouterr().out
        )
        operations.extend(
            [
                ("writes", len(df.columns)),
                *(("shuffles", int(width)) for width in shuffle_widths),
            ]
        )
        return original_writer(df)

    def count_operations(min_columns=WIDE):
        counts = Counter(kind for kind, width in operations if width >= min_columns)
        operations.clear()
        return dict(counts)

    monkeypatch.setattr(storage, "parquet_writer", spy_writer)
    return count_operations


def test_skewed_ticker_is_deduplicated_before_repartitioning(spark, settings):
    settings({MAX_GROUP_ROWS_SETTING: 5})
    load_counts = {"BUSY": 9, "QUIET": 2}
    rows = [
        make_bar(ticker, 0, float(load), load)
        for ticker, count in load_counts.items()
        for load in range(1, count + 1)
    ]
    raw_df = PRICE_BARS.create(spark, rows)
    repartitioned_df = repartition_by_ticker(raw_df, 3)
    assert dict(repartitioned_df.groupBy("ticker").count().collect()) == {
        "BUSY": 1,
        "QUIET": 2,
    }
    assert_same_rows(
        get_latest_bars(repartitioned_df),
        collect_dicts(get_latest_bars(raw_df)),
        BAR_KEY,
    )


def test_uncommitted_upsert_is_visible_only_to_its_writer(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PRICE_BARS, BAR_KEY, "load_id")
    with pytest.raises(KeyError), table.upserting(
        PRICE_BARS.create(spark, [make_bar("A", 0, 1.0)])
    ) as read_staged:
        assert read_staged().count() == 1
        raise KeyError
    assert not table.exists()
    table.upsert(PRICE_BARS.create(spark, [make_bar("B", 400, 2.0)]), in_place=True)
    assert [row.ticker for row in table.read().collect()] == ["B"]


def test_initial_indicator_refresh_does_not_shuffle_indicator_rows(
    spark, bars, tmp_path, moves
):
    refresh_indicators(spark, bars, str(tmp_path / "out"))
    assert moves(min_columns=6) == {"writes": 1}
