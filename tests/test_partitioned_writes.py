"""Test that loads partition valid and rejected rows without a sort, in any session. All documents are synthetic."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import DataFrameWriter
from scorelake.plans.queries import clean_match_deliveries
from scorelake.streaming.queries import stream_match_deliveries
from tests.support.documents import make_sample_match, make_raw_row
from tests.support.rows import add_parquet_file

_MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def sorts(monkeypatch, configure):
    """Record whether each partitioned write requires a sort, starting from Spark's default writer limit."""
    configure(_MAX_WRITERS_CONF_KEY, 0)
    sort_flags = []
    original_partition_by = DataFrameWriter.partitionBy

    def partition_by_spy(writer, *columns):
        sort_flags.append(int(writer._spark.conf.get(_MAX_WRITERS_CONF_KEY)) <= 2)
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", partition_by_spy)
    return sort_flags


def test_bulk_load_avoids_sort_and_restores_session_conf(spark, tmp_path, sorts):
    add_parquet_file(tmp_path, "raw_matches", [make_raw_row(make_sample_match())])
    assert not clean_match_deliveries(spark, str(tmp_path)).isEmpty()
    assert sorts == [False] and spark.conf.get(_MAX_WRITERS_CONF_KEY) == "0"


def test_micro_batch_avoids_sort_despite_separate_session(spark, tmp_path, sorts):
    add_parquet_file(tmp_path, "raw_matches", [make_raw_row(make_sample_match())])
    assert not stream_match_deliveries(spark, str(tmp_path)).isEmpty()
    assert sorts == [False] and spark.conf.get(_MAX_WRITERS_CONF_KEY) == "0"
