"""Tests for the row clustering and compression that reduce model storage size."""

from datetime import UTC, date, datetime
from itertools import groupby

import pyarrow.parquet as pq

from branchtally.jobs.build import build
from branchtally.plans.warehouse import Warehouse
from tests.tables import customer, collect_sorted_rows, settings


def test_build_clusters_snapshots_by_customer(folder_of, store):
    loads = [datetime(2026, 4, day, tzinfo=UTC) for day in range(1, 7)]
    run_date = date(2026, 4, 10)
    landing = folder_of(
        lending_customers=[
            customer(i, loaded_at=load) for load in loads for i in range(40)
        ]
    )
    with settings(
        store.spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        stored_df = build(landing, store, run_date).customer_360
    assert [
        len(list(group))
        for _, group in groupby(row.lending_customer_id for row in stored_df.collect())
    ] == [6] * 40
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        Warehouse(landing, run_date).customer_360
    )


def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, store, tmp_path, request
):
    def write_and_get_id_metadata(table: str) -> pq.ColumnChunkMetaData:
        with store.transaction() as txn:
            txn.replace(table, spark.range(0, 100_000, 1, 1))
        (file,) = tmp_path.glob(f"*/{table}/*/*.parquet")
        return pq.read_metadata(file).row_group(0).column(0)

    id_metadata = write_and_get_id_metadata("by_default")
    assert (
        id_metadata.compression == "ZSTD" and id_metadata.total_compressed_size < 10_000
    )
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.parquet.compression.codec")
    )
    spark.conf.set("spark.sql.parquet.compression.codec", "snappy")
    assert write_and_get_id_metadata("as_chosen").compression == "SNAPPY"
