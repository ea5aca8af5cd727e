"""The paged portal data source, read from local page files."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from carelens.sources import paged
from carelens.sources.portal import land_pages, page_completeness_check


def _write_pages(records, limit, skip=()):
    folder = tempfile.mkdtemp(prefix="run-pages-", dir="/tmp")
    for offset in paged.page_offsets(len(records), limit):
        if offset in skip:
            continue
        with open(os.path.join(folder, f"{offset}.json"), "w", encoding="utf-8") as handle:
            json.dump(records[offset:offset + limit], handle)
    return folder


def _as_fetches(pages, run_id=1):
    return pages.select(F.lit(run_id).cast("bigint").alias("run_id"), F.lit("tag").alias("dataset_tag"),
                        F.lit("").alias("query"), "page_offset", "page_limit",
                        F.lit(dt.datetime(2016, 1, 1)).alias("fetched_at"), "http_status", "body")


def test_page_offsets_include_the_short_page():
    assert paged.page_offsets(0, 10) == [0]
    assert paged.page_offsets(9, 10) == [0]
    assert paged.page_offsets(10, 10) == [0, 10]
    assert paged.page_offsets(11, 10) == [0, 10]


@pytest.mark.parametrize("n", [0, 9, 10, 11, 31])
def test_every_row_once(spark, n):
    paged.register(spark)
    # records invented for the test
    records = [{":id": f"r{i:03d}", "length_of_stay": i, "facility_name": "A"} for i in range(n)]
    folder = _write_pages(records, 10)
    pages = (spark.read.format("paged_portal").option("location", folder).option("row_count", n)
             .option("page_limit", 10).load())
    assert pages.rdd.getNumPartitions() == len(paged.page_offsets(n, 10))
    landed = land_pages(_as_fetches(pages)).collect()
    assert sorted(r.row_id for r in landed) == [f"r{i:03d}" for i in range(n)]
    check = page_completeness_check(_as_fetches(pages)).first()
    assert check.complete and check.records == n


def test_missing_page_is_reported(spark):
    paged.register(spark)
    records = [{":id": f"r{i}"} for i in range(25)]
    folder = _write_pages(records, 10, skip={10})
    pages = (spark.read.format("paged_portal").option("location", folder).option("row_count", 25)
             .option("page_limit", 10).load())
    statuses = {r.page_offset: r.http_status for r in pages.collect()}
    assert statuses == {0: 200, 10: 404, 20: 200}
    check = page_completeness_check(_as_fetches(pages)).first()
    assert not check.complete and check.failed_offsets == 1
