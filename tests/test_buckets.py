"""Stage tables are bucketed by ticker, so downstream stages do not need a shuffle."""

import re

import pandas as pd
import pytest

from barweave.defaults import BAR_KEY
from barweave.sources import stages
from barweave.sources.buckets import Buckets
from barweave.sources.tables import PRICE_BARS, WATCHLISTS
from tests.support import assert_same_rows, random_bars, collect_dicts


def test_write_stage_writes_one_sorted_file_per_bucket_and_leaves_no_catalog_entry(
    spark, tmp_path
):
    bars = PRICE_BARS.create(spark, list(random_bars("ABCDEFGHIJ", 0, 30))[::-1])
    stage_dir = tmp_path / "it's 5% bars"
    for _ in range(2):
        stages.write_stage(bars.repartition(5), str(stage_dir), Buckets(3, ["ticker"]))

    bucket_pdfs = [pd.read_parquet(path) for path in stage_dir.glob("part-*")]
    assert (
        len(bucket_pdfs) == 3
        and sum(pdf["ticker"].nunique() for pdf in bucket_pdfs) == 10
    )
    assert all(
        pdf.set_index(list(BAR_KEY)).index.is_monotonic_increasing
        for pdf in bucket_pdfs
    )
    assert_same_rows(
        stages.read_stage(spark, PRICE_BARS, str(stage_dir)),
        collect_dicts(bars),
        BAR_KEY,
    )
    assert spark.catalog.listTables() == []

    stages.write_stage(bars.where("close < 0"), str(stage_dir), Buckets(3, ["ticker"]))
    assert stages.read_stage(spark, PRICE_BARS, str(stage_dir)).isEmpty()
