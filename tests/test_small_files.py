"""Jobs over many small files; folders and contents are made up."""

import os

import pytest

from kiln.sources import files


@pytest.fixture
def folder(tmp_path):
    found = {"a.txt": b"one\ntwo", "x/b.txt": b"\xc3\xa9\n\nlast\n", "x/y/c.txt": b"deep\n", "x/empty.txt": b"",
             "x/_marker": b"hidden\n"}
    for name, data in found.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    return str(tmp_path / "in")


def test_compaction_takes_files_of_all_folders(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    assert files.compact_files(spark, folder, out, target_bytes=10) == 3
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 3
    assert sorted(r.line for r in files.read_lines(spark, out).collect()) == ["", "deep", "last", "one", "two", "é"]


def test_container_holds_files_of_all_folders(spark, folder, tmp_path):
    packed = files.pack_files(spark, folder, str(tmp_path / "out"))
    assert {r.name: bytes(r.content) for r in packed.collect()} == {
        "a.txt": b"one\ntwo", "b.txt": b"\xc3\xa9\n\nlast\n", "c.txt": b"deep\n", "empty.txt": b"",
        "_marker": b"hidden\n"}


def test_offsets_in_files_of_all_folders(spark, folder):
    assert sorted(map(tuple, files.lines_with_offsets(spark, folder).collect())) == [
        ("a.txt", 0, "one"), ("a.txt", 4, "two"), ("b.txt", 0, "é"), ("b.txt", 3, ""), ("b.txt", 4, "last"),
        ("c.txt", 0, "deep")]
