"""Tests for bulk file moves on a mounted filesystem."""

from __future__ import annotations

import os

import pytest

from feedvitals.sources.folders import Folder

MOVE_TARGETS = {f"staged{i}": f"tree/{i % 50}/{i}/file" for i in range(600)}


@pytest.fixture
def folder(spark, tmp_path):
    for name in MOVE_TARGETS:
        (tmp_path / name).write_text(name)
    return Folder(spark, str(tmp_path))


def test_bulk_move_runs_on_executors(folder, tmp_path, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(os, "rename", lambda *_: pytest.fail("renamed outside a task"))
        folder.move(MOVE_TARGETS)
    assert all(
        (tmp_path / target).read_text() == source
        for source, target in MOVE_TARGETS.items()
    )
    assert os.listdir(tmp_path) == ["tree"]


def test_retry_completes_partial_move_but_missing_file_raises(folder, tmp_path):
    folder.move({"staged7": MOVE_TARGETS["staged7"]})
    folder.move(MOVE_TARGETS)
    assert all(
        (tmp_path / target).read_text() == source
        for source, target in MOVE_TARGETS.items()
    )
    with pytest.raises(FileNotFoundError):
        folder.move({"lost": "tree/lost"})
