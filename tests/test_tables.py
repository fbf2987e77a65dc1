"""Tests for table read consistency after full, failed, repeated and partial writes."""

import random
from pathlib import Path

import pytest

from pitchlake.operators.rows import create_literal_df
from pitchlake.sources import tables
from pitchlake.sources.lake import Lake
from pitchlake.sources.tables import DELETED_COLUMN, LINEAGE_COLUMN, PartitionedTable
from tests.samples import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(spark, rows, "k bigint, v string")


def test_reading_unpublished_table_raises(lake):
    assert not lake.analytics("t").exists()
    with pytest.raises(FileNotFoundError):
        lake.analytics("t").read()


def test_replace_preserves_snapshot_for_existing_readers(lake, pairs):
    table = lake.analytics("t")
    assert table.replace(pairs((1, "old"), (2, "old"))) == 2
    snapshot_df = table.read()
    old_folders = table.folders()
    assert table.replace(pairs()) == 0
    assert_rows_equal(table.read(), [])
    assert_rows_equal(snapshot_df, [(1, "old"), (2, "old")])
    assert lake.superseded() == old_folders


def test_failed_write_is_not_visible_to_readers(spark, lake, pairs):
    table = lake.analytics("t")
    table.replace(pairs((1, "old")))
    fail_on_last_row_expr = "if(id = 7, raise_error('disk full'), 'new') AS v"
    failing_df = spark.range(8).selectExpr("id AS k", fail_on_last_row_expr)
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df, "second")
    assert not table.has("second")
    assert_rows_equal(table.read(), [(1, "old")])
    table.replace(pairs((2, "new")), "second")
    assert_rows_equal(table.read(), [(2, "new")])


def test_append_is_idempotent_per_label(lake, pairs):
    table = lake.analytics("t")
    for label in ("a", "b", "a"):
        table.append(pairs((1, label)), label)
    assert_rows_equal(table.read(), [(1, "a"), (1, "b")])
    with pytest.raises(ValueError, match="label"):
        table.append(pairs(), "../elsewhere")


def test_upsert_updates_inserts_and_deletes_are_visible_to_new_readers(
    spark, lake, pairs
):
    table = lake.analytics("t")
    table.replace(pairs((1, "a"), (2, "b"), (3, "c"), (None, "d")))
    table.upsert(pairs((1, "x"), (4, "x"), (None, "x")), ["k"])
    table.upsert(
        pairs((1, "y"), (1, "z"), (2, "")).selectExpr(
            "*", f"k = 2 AS {DELETED_COLUMN}"
        ),
        ["k"],
    )
    reopened = Lake(spark, lake.root).analytics("t")
    assert_rows_equal(
        reopened.read(), [(1, "y"), (1, "z"), (3, "c"), (4, "x"), (None, "x")]
    )


def test_pending_upserts_are_compacted_into_one_folder(spark, lake, pairs, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 3)
    table = lake.analytics("t")
    for i in range(3):
        table.upsert(pairs((i % 2, str(i))), ["k"], f"batch-{i}")
    (folder,) = table.folders()
    assert folder.endswith("batch-2")
    assert_rows_equal(spark.read.parquet(folder), [(0, "2"), (1, "1")])


@pytest.fixture
def large_table(spark, lake, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 3)
    table = lake.analytics("t")
    table.replace(spark.range(20_000).selectExpr("id AS k", "md5(string(id)) AS v"))
    return table


def test_small_upserts_are_compacted_without_rewriting_table(
    spark, lake, pairs, large_table
):
    (base_folder,) = large_table.folders()
    lake.register("gathering_")
    for i, row in enumerate(
        [(1, "a"), (2, "gone"), (1, "b"), (None, "c"), (3, "d"), (3, "e")]
    ):
        large_table.upsert(
            pairs(row).selectExpr("*", f"v = 'gone' AS {DELETED_COLUMN}"),
            ["k"],
            f"b{i}",
        )
    large_table.upsert(pairs((1, "a")), ["k"], "b0")
    assert large_table.folders()[0] == base_folder and len(large_table.folders()) == 3
    assert len(large_table.superseded()) == 6
    reopened = Lake(spark, lake.root).analytics("t")
    for df in (reopened.read(), spark.table("gathering_analytics.t")):
        assert df.count() == 20_000
        assert_rows_equal(
            df.filter("k IS NULL OR k IN (1, 2, 3)"), [(1, "b"), (3, "e"), (None, "c")]
        )


def test_large_upserts_trigger_full_table_rewrite(spark, large_table):
    for i in range(3):
        changes_df = spark.range(2_000).selectExpr(
            "id AS k", f"md5(string(id + {i})) AS v"
        )
        large_table.upsert(changes_df, ["k"])
    (folder,) = large_table.folders()
    assert spark.read.parquet(folder).count() == 20_000


def test_compaction_preserves_row_appended_between_upserts(pairs, large_table):
    large_table.upsert(pairs((1, "a")), ["k"])
    large_table.append(pairs((1, "appended")))
    for value in "bc":
        large_table.upsert(pairs((2, value)), ["k"])
    assert_rows_equal(
        large_table.read().filter("k IN (1, 2)"), [(1, "a"), (1, "appended"), (2, "c")]
    )


def test_catalog_reflects_every_write_to_registered_lake(spark, lake, pairs):
    lake.register("following_")
    table = Lake(spark, lake.root).analytics("t")
    changes_df = pairs((2, "x"), (3, ""), (None, "x")).selectExpr(
        "*", f"k <=> 3 AS {DELETED_COLUMN}"
    )
    writes = [
        lambda: table.upsert(pairs((1, "first")), ["k"]),
        lambda: table.replace(pairs((2, "b"), (3, "c"), (None, "d"))),
        lambda: table.upsert(
            changes_df.selectExpr("*", f"'hidden' AS {LINEAGE_COLUMN}"), ["k"]
        ),
        *[lambda: table.append(pairs((3, "again")))] * 2,
    ]
    for write in writes:
        write()
        assert_rows_equal(
            spark.table("following_analytics.t"), collect_rows(table.read())
        )
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(1).selectExpr(
                "id AS k", "string(raise_error('disk full')) AS v"
            )
        )
    expected = [(2, "x"), (None, "x"), (3, "again"), (3, "again")]
    assert_rows_equal(spark.table("following_analytics.t"), expected)


def test_failed_replace_preserves_existing_rejects(spark, lake, pairs):
    rejects = lake.errors("pairs", "all", "k bigint, v string")
    rejects.replace(pairs((1, "old")))
    with pytest.raises(Exception, match="disk full"):
        rejects.replace(
            spark.range(1).selectExpr("id", "string(raise_error('disk full'))")
        )
    assert_rows_equal(rejects.read(), [(1, "old")])


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, tmp_path, pairs
):
    table = PartitionedTable(spark, str(tmp_path), "v string, k bigint", "k")
    table.replace(pairs((1, "a"), (2, "b"), (3, "c"), (None, "d")))
    table.replace_partitions(pairs((1, "x"), (5, "y")), [1, 2, 5, None])
    assert_rows_equal(table.read(), [("x", 1), ("c", 3), ("y", 5)])
    replaced_partitions = ["k=1", "k=2", "k=__HIVE_DEFAULT_PARTITION__"]
    assert table.superseded() == [
        f"{table.folders()[0]}/{name}" for name in replaced_partitions
    ]


def test_csv_round_trip_preserves_strings(spark, lake):
    # Fuzz with random strings of characters that commonly break CSV parsers.
    rng = random.Random(1)
    fuzzed = [
        "".join(rng.choices('",\\\r\n\t #a\0\ufeff', k=rng.randrange(6)))
        for _ in range(1500)
    ]
    texts = [None, "a", "b", "long " * 300_000, *EDGE_CASE_TEXTS, *fuzzed]
    rows = [(None, None), *zip(texts, texts[1:] + texts[:1], strict=True)]
    table = lake.errors("texts", "all", "a string, b string")
    table.replace(create_literal_df(spark, rows, table.schema))
    assert_rows_equal(table.read(), rows)
    assert all(
        file.read_bytes().startswith(b"a,b\n")
        for file in Path(lake.root).rglob("*.csv")
    )
