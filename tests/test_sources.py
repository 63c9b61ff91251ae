"""Tests for the table store, CSV exports and scratch space."""

from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import collect_sorted_rows
from tillhouse.operators.frames import create_literal_df
from tillhouse.sources.csv import read_csv, write_csv
from tillhouse.sources.schemas import Table
from tillhouse.sources.scratch import Scratch, shared_folder
from tillhouse.sources.store import Store, tombstone_table_for

VISITS = Table("visits", ("id",), {"id": "int", "day": "date"}, month_of="day")


def create_visits_df(spark, *id_month_pairs):
    rows = [
        {"id": visit_id, "day": f"2025-{month:02d}-01"}
        for visit_id, month in id_month_pairs
    ]
    return create_literal_df(spark, rows, VISITS.ddl)


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.transaction() as transaction:
        transaction.replace(
            VISITS, create_visits_df(spark, (1, 1), (2, 1), (3, 2), (4, 3))
        )
    return store


def test_upsert_is_append_only_and_compaction_rewrites_only_affected_partitions(
    spark, store
):
    january, february, march = store.folders(VISITS)
    snapshot_df = store.read(VISITS)
    for changes in ([(1, 4), (3, 4), (5, 5)], [(1, 1)]):
        with store.transaction() as transaction:
            transaction.upsert(VISITS, create_visits_df(spark, *changes))
    expected = [(1, 1), (2, 1), (3, 4), (4, 3), (5, 5)]
    assert collect_sorted_rows(store.read(VISITS), "id", "month") == expected
    assert store.read_with_files(VISITS).filter("file_size > 0").count() == len(
        expected
    )
    assert store.unused_folders() == []

    store.compact([VISITS])
    assert collect_sorted_rows(store.read(VISITS), "id", "month") == expected
    assert {january, february, march}.intersection(store.folders(VISITS)) == {march}
    assert store.folders(tombstone_table_for(VISITS)) == []
    assert (
        snapshot_df.count()
        == Store(spark, store.root, version=1).read(VISITS).count()
        == 4
    )


def test_compaction_leaves_one_directory_per_partition(spark, store):
    with store.transaction() as transaction:
        transaction.append(VISITS, create_visits_df(spark, (5, 3)))
    rows = collect_sorted_rows(store.read(VISITS))
    unchanged_dirs = store.folders(VISITS)[:2]
    store.compact([VISITS])
    assert store.folders(VISITS)[:-1] == unchanged_dirs
    assert collect_sorted_rows(store.read(VISITS)) == rows


def test_failed_transaction_commits_no_tables_or_properties(spark, store):
    other_table = Table("other", VISITS.key, VISITS.columns)
    with pytest.raises(Exception, match="boom"), store.transaction() as transaction:
        transaction.properties["done"] = True
        transaction.drop_months(VISITS, [date(2025, 1, 1)])
        transaction.append(
            other_table,
            create_visits_df(spark, (1, 1)).filter("raise_error('boom') IS NULL"),
        )
    reopened_store = Store(spark, store.root)
    assert reopened_store.read(VISITS).count() == 4
    assert not reopened_store.has(other_table) and not reopened_store.properties


def test_rejects_commit_from_stale_writer(spark, store):
    stale_store = Store(spark, store.root)
    with store.transaction() as transaction:
        transaction.properties["winner"] = "first"
    with pytest.raises(FileExistsError), stale_store.transaction() as transaction:
        transaction.properties["winner"] = "second"
    assert Store(spark, store.root).properties == {"winner": "first"}


def test_csv_round_trip_preserves_special_characters_and_nulls(spark, tmp_path):
    special_chars = ',"\\\r\n\t #\0a\ufeff\u2028𠮷'
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product(special_chars, repeat=length)
    ]
    texts += [None, "null", "\\N"]
    rows = [
        {"first": text, "number": number, "last": text}
        for number, text in enumerate(texts)
    ]
    df = create_literal_df(spark, rows, "first string, number int, last string")
    path = str(tmp_path / "export")
    write_csv(df, path)
    assert [row.asDict() for row in read_csv(spark, path, df.schema).collect()] == rows


def test_csv_export_fails_if_directory_exists(spark, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        write_csv(spark.range(1), str(tmp_path))


def test_scratch_space_cleans_up_only_its_own_files(spark):
    retained_df = Scratch(spark).save(spark.range(2))
    with Scratch(spark) as scratch:
        file = Path(
            scratch.save(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert file.exists() and shared_folder(spark).removeprefix("file:") in str(file)
    assert not file.exists() and retained_df.count() == 2


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
