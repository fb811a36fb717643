"""Collections of which an update writes only the buckets it changes.  All listings are made up for the tests."""

from staysearch.operators import collections as C
from staysearch.plans.context import Workspace
from staysearch.plans.incremental import apply_file, incremental_collections, read_collection

COLUMNS = "row_no long, load_no int, id string, name string, host_id string"


def test_an_update_of_one_listing_leaves_other_files_alone(spark, tmp_path):
    folder = f"file://{tmp_path}/collections"
    full = [(i, 0, str(i), f"Flat {i}", f"h{i % 7}") for i in range(40)] + [(40, 0, None, "No id", "h1")]
    apply_file(spark, spark.createDataFrame(full, COLUMNS), folder, first=True, buckets=8)
    before = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    change = spark.createDataFrame([(41, 1, "5", "Flat 5, renewed", "h5")], COLUMNS)
    for _ in range(2):
        summary = apply_file(spark, change, folder)
        assert [summary[f"{t}_buckets"] for t in ("properties", "hosts", "rejects")] == [1, 1, 0]
        rows = {r.id: r["name"] for r in read_collection(spark, folder, "properties").collect()}
        assert rows == {i: f"Flat {i}" for i in range(40)} | {5: "Flat 5, renewed"}
    after = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    assert before.items() <= after.items() and len(after) == len(before) + 4


def test_all_files_in_turn_give_the_collections_of_all_lines(spark, tiny):
    norm = C.normalize_lines(Workspace.of(spark, tiny).lines)
    expected = {("property", str(r.id), r.source_load_no, r.source_row_no) for r in C.current_properties(norm).collect()}
    expected |= {("host", r.host_id, r.source_load_no, r.source_row_no) for r in C.current_hosts(norm).collect()}
    got = [tuple(r) for r in incremental_collections(spark, tiny).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_collections_that_start_empty(spark, tmp_path):
    folder = f"file://{tmp_path}/collections"
    apply_file(spark, spark.createDataFrame([], COLUMNS), folder, first=True)
    assert read_collection(spark, folder, "hosts").count() == 0
    apply_file(spark, spark.createDataFrame([(1, 1, "7", "Loft", "h1")], COLUMNS), folder)
    assert [r.host_id for r in read_collection(spark, folder, "hosts").collect()] == ["h1"]
