"""Streams over a feed that arrives in several batches, with a replayed one."""

import pytest

from dimflow.plans import staging
from dimflow.sources.tables import read_table, table_path
from dimflow.streaming import jobs


@pytest.fixture(scope="module")
def feed(spark, sf0001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("feed") / "stg")
    read_table(spark, sf0001, "stg_cust_mstr").repartition(4).write.parquet(path)
    return path


def test_counts_over_several_batches(spark, sf0001, feed, tmp_path):
    root = jobs.run_lob_customer_counts(spark, feed, str(tmp_path), files_per_batch=1)
    assert len(jobs.committed_versions(spark, root)) == 4
    stg = read_table(spark, sf0001, "stg_cust_mstr")
    want = stg.groupBy("FNCL_LOB_ID").agg({"*": "count"})
    got = jobs.read_current(spark, root).select("FNCL_LOB_ID", "n_rows")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_latest_customer_over_several_batches(spark, sf0001, feed, tmp_path):
    root = jobs.run_latest_customer(spark, feed, str(tmp_path), files_per_batch=2)
    got = {(r.CUST_ID, r.LOAD_TS, r.BATCH_ID) for r in jobs.read_current(spark, root).collect()}
    assert got == {(r.CUST_ID, r.LOAD_TS, r.BATCH_ID) for r in staging.stg_latest_customer(spark, sf0001).collect()}


def test_seed_inserts_each_code_once_over_several_batches(spark, sf0001, feed, tmp_path):
    root = jobs.run_lob_seed(spark, feed, table_path(sf0001, "finc_lob_dim_v1"), str(tmp_path), files_per_batch=1)
    paths = [p for _, p in jobs.committed_versions(spark, root)]
    codes = [r.FINC_LOB_CD for r in spark.read.parquet(*paths).collect()]
    known = {r.FINC_LOB_CD for r in read_table(spark, sf0001, "finc_lob_dim_v1").collect()}
    fed = {r.FNCL_LOB_ID for r in read_table(spark, sf0001, "stg_cust_mstr").collect()}
    assert sorted(codes) == sorted(fed - known - {None})


@pytest.fixture(scope="module")
def many_files(spark, sf0001, tmp_path_factory):
    """Tables of several files, in folders named like single files."""
    tables = str(tmp_path_factory.mktemp("tables"))
    for name in ("stg_cust_mstr", "export_docs", "finc_lob_dim_v1"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(table_path(tables, name))
    return tables


@pytest.mark.parametrize("job", [jobs.stream_export_latest, jobs.stream_lob_seed])
def test_tables_of_several_files_are_streamed_whole(spark, sf0001, many_files, job):
    assert job(spark, many_files).count() == job(spark, sf0001).count()


def test_latest_customer_of_a_table_of_several_files(spark, sf0001, many_files):
    got = {(r.CUST_ID, r.LOAD_TS, r.BATCH_ID) for r in jobs.stream_latest_customer(spark, many_files).collect()}
    assert got == {(r.CUST_ID, r.LOAD_TS, r.BATCH_ID) for r in staging.stg_latest_customer(spark, sf0001).collect()}


def test_counts_of_a_table_of_several_files(spark, sf0001, many_files):
    rows = jobs.stream_lob_customer_counts(spark, many_files).agg({"n_rows": "sum"}).first()[0]
    assert rows == read_table(spark, sf0001, "stg_cust_mstr").count()


def test_replayed_batch_keeps_what_was_committed(spark, tmp_path):
    root = str(tmp_path / "batches")
    jobs.keep_batch(spark.range(3), root, 7)
    first = jobs.committed_versions(spark, root)
    jobs.keep_batch(spark.range(5), root, 7)
    assert jobs.committed_versions(spark, root) == first
    assert spark.read.parquet(first[0][1]).count() == 3
