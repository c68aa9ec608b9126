"""Tests for scratch storage, metadata files and scoped Spark settings."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from millrace import SettingsError
from millrace.files import Folder, Journal
from millrace.session import scoped_settings
from millrace.workspace import materialize, get_shared_folder, temporary_tables


def test_materialize_uses_shared_folder_and_only_temporary_tables_are_removed(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with temporary_tables():
        assert materialize(spark.range(3), "passing").count() == 3
        assert list(shared_dir.glob("passing-*"))
    persistent_df = materialize(spark.range(3), "lasting")
    assert not list(shared_dir.glob("passing-*")) and persistent_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_path_on_cluster_logs_warning(caplog):
    context = SimpleNamespace(master="yarn")
    settings = {"spark.checkpoint.dir": "file:/mnt/work"}
    assert (
        get_shared_folder(SimpleNamespace(sparkContext=context, conf=settings))
        == "file:/mnt/work"
    )
    assert "file:/mnt/work is a local path" in caplog.text


def test_folder_does_not_delete_or_overwrite_unmanaged_files(spark, tmp_path):
    (tmp_path / "theirs").write_text("1")
    folder = Folder(spark, tmp_path.as_uri())
    with pytest.raises(PermissionError):
        folder.discard("theirs")
    with pytest.raises(FileExistsError):
        folder.write_json("theirs", 2)
    assert folder.names() == ["theirs"] and folder.read_json("theirs") == 1


def test_journal_returns_latest_entry_and_rejects_concurrent_writer(spark, path):
    writer = Journal(spark, path("journal"))
    concurrent_writer = Journal(spark, path("journal"))
    assert concurrent_writer.latest() is None
    for entry in range(9):
        writer.add(entry)
        assert Journal(spark, path("journal")).latest() == entry
    with pytest.raises(FileExistsError):
        concurrent_writer.add("too late")


def test_scoped_settings_are_reverted_after_error(spark):
    settings = {"spark.sql.shuffle.partitions": 3, "spark.sql.files.openCostInBytes": 1}
    with pytest.raises(LookupError), scoped_settings(spark, settings):
        raise LookupError
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]
