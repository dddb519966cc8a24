"""Tests for atomic dataset commits and leases."""

import shutil
import time

import pytest

from crawlframe.plans.leases import UpdateInProgress, exclusive_update
from crawlframe.sources import datasets
from crawlframe.sources.datasets import Dataset, read_table, write_table
from tests.support.compare import rows


def test_overwrite_preserves_snapshot_for_existing_readers(spark, tmp_path):
    snapshot = write_table(spark.range(3), str(tmp_path))
    write_table(spark.range(10, 11), str(tmp_path))
    assert (rows(snapshot), rows(read_table(spark, str(tmp_path)))) == (
        [(0,), (1,), (2,)],
        [(10,)],
    )


def test_failed_transaction_rolls_back_all_changes(spark, tmp_path):
    write_table(spark.range(1), str(tmp_path))
    dataset = Dataset(spark, str(tmp_path))
    with pytest.raises(Exception, match="on purpose"), dataset.transaction():
        dataset.replace("rows", spark.range(5))
        dataset.note(half="done")
        dataset.replace(
            "other", spark.range(5).filter("assert_true(id < 3, 'on purpose') IS NULL")
        )
    for reader in (dataset, Dataset(spark, str(tmp_path))):
        assert (list(reader.tables), reader.notes, rows(reader.read("rows"))) == (
            ["rows"],
            {},
            [(0,)],
        )


def test_second_concurrent_writer_fails(spark, tmp_path):
    first = Dataset(spark, str(tmp_path))
    second = Dataset(spark, str(tmp_path))
    with first.transaction():
        first.note(writer=1)
    with pytest.raises(FileExistsError), second.transaction():
        second.note(writer=2)
    assert Dataset(spark, str(tmp_path)).notes == {"writer": 1}


def test_dataset_opens_latest_version(spark, tmp_path):
    for version in range(20):
        with Dataset(spark, str(tmp_path)).transaction() as dataset:
            assert dataset.version == version
            dataset.note(number=version)


@pytest.mark.parametrize("first_rows, keeps_first_folder", [(4, False), (50_000, True)])
def test_upserts_replace_rows_by_key_and_are_compacted(
    spark, tmp_path, monkeypatch, first_rows, keeps_first_folder
):
    monkeypatch.setattr(datasets, "MAX_LAYERS", 2)
    with Dataset(spark, str(tmp_path)).transaction() as dataset:
        dataset.upsert(
            "rows", spark.range(first_rows).selectExpr("id", "'first' AS load"), ["id"]
        )
        [first_folder] = dataset.folders("rows")
        dataset.upsert(
            "rows", dataset.read("rows").limit(0), ["id"], removed=spark.range(2, 3)
        )
        for batch in (
            [(None, "a"), (0, "a"), (1, "a")],
            [(1, "b"), (1, "c")],
            [(None, "e")],
            [(None, "d")],
        ):
            dataset.upsert(
                "rows", spark.createDataFrame(batch, "id bigint, load string"), ["id"]
            )
    reopened = Dataset(spark, str(tmp_path))
    actual = reopened.read("rows").filter("nvl(id, 0) < 4")
    assert rows(actual) == [(0, "a"), (1, "b"), (1, "c"), (3, "first"), (None, "d")]
    assert len(reopened.folders("rows")) <= 2
    assert (first_folder in reopened.folders("rows")) == keeps_first_folder


def test_copied_dataset_reads_from_new_location(spark, tmp_path):
    write_table(spark.range(2), str(tmp_path / "here"))
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    assert all(
        "/there/" in file
        for file in read_table(spark, str(tmp_path / "there")).inputFiles()
    )


def test_lease_is_renewed_while_held_and_released_on_failure(spark, tmp_path):
    with pytest.raises(UpdateInProgress), exclusive_update(
        spark, str(tmp_path), lease_seconds=2
    ):
        time.sleep(2.5)
        with exclusive_update(spark, str(tmp_path), lease_seconds=2):
            pass
    with exclusive_update(spark, str(tmp_path)):
        pass


def test_lease_expires_after_crashed_update(spark, tmp_path):
    (tmp_path / "_leases").mkdir()
    (tmp_path / "_leases" / "00000001").touch()
    with pytest.raises(UpdateInProgress), exclusive_update(spark, str(tmp_path)):
        pass
    time.sleep(0.3)
    with exclusive_update(spark, str(tmp_path), lease_seconds=0.2):
        pass
