"""Listing landed files, and building, refreshing and re-embedding an index."""

import datetime as dt

import pytest
from tessera.operators.questions import answer_from_index
from tessera.session import fresh_work_path
from tessera.sources import store
from tessera.sources.corpus import latest_files, read_landed_files, scan_files
from tessera.sources.index_store import build_index, reembed_index, refresh_index

SCHEMA = "file_id long, path string, modification_time timestamp, length long, content binary"


def landed(spark, rows):
    """Files from (id, path, day, text); bytes stand for damaged content."""
    made = [(i, path, dt.datetime(2025, 1, day), None if text is None else len(text),
             text.encode() if isinstance(text, str) else text) for i, path, day, text in rows]
    return spark.createDataFrame(made, SCHEMA)


BEFORE = [(1, "corpus/top.pdf", 1, "top"), (2, "corpus/a/same.pdf", 1, "same\fpage"), (3, "corpus/a/old.pdf", 1, "old"),
          (4, "corpus/a/b/c/moved.pdf", 1, "moved"), (5, "corpus/a/bad.pdf", 1, b"\xff\xfe"), (6, "corpus/a/none.pdf", 1, None),
          (7, "corpus/a/old.pdf", 2, "newer"), (8, "corpus/a/x.PDF", 1, "no"), (9, "other/x.pdf", 1, "no"),
          (10, "corpus/a/_kept.pdf", 1, "")]
AFTER = BEFORE[:3] + BEFORE[4:] + [(11, "corpus/top.pdf", 9, "changed"), (12, "corpus/moved.pdf", 9, "moved"),
                                   (13, "corpus/a/none.pdf", 9, "filled")]


def texts(df):
    return sorted((r["chunk_id"], r["text"]) for r in df.collect())


def test_files_at_any_depth(spark):
    found = {r["path"]: (r["file_id"], r["length"], r["is_empty"]) for r in scan_files(landed(spark, BEFORE)).collect()}
    assert found == {"corpus/top.pdf": (1, 3, False), "corpus/a/same.pdf": (2, 9, False), "corpus/a/old.pdf": (7, 5, False),
                     "corpus/a/b/c/moved.pdf": (4, 5, False), "corpus/a/bad.pdf": (5, 2, False),
                     "corpus/a/none.pdf": (6, None, True), "corpus/a/_kept.pdf": (10, 0, True)}
    assert {r["file_id"] for r in latest_files(landed(spark, BEFORE)).collect()} == {1, 2, 4, 5, 6, 7, 10}


@pytest.mark.parametrize("remove", [False, True])
def test_refresh_equals_a_new_index(spark, remove):
    root, again = fresh_work_path(spark, "index"), fresh_work_path(spark, "index")
    build_index(landed(spark, BEFORE), root)
    refreshed = texts(refresh_index(landed(spark, AFTER), root, remove_missing=remove))
    left = [] if remove else [("corpus/a/b/c/moved.pdf|0|0", "moved")]
    assert refreshed == sorted(texts(build_index(landed(spark, AFTER), again)) + left)
    parts = [f"{root}{part}" for part in ("", "/_processed", "/_file_report")]
    versions = [store.live_versions(spark, part) for part in parts]
    assert texts(refresh_index(landed(spark, AFTER), root, remove_missing=remove)) == refreshed
    assert [store.live_versions(spark, part) for part in parts] == versions


def test_removed_file_can_return(spark):
    root = fresh_work_path(spark, "index")
    before = texts(build_index(landed(spark, BEFORE), root))
    refresh_index(landed(spark, BEFORE[1:]), root, remove_missing=True)
    assert texts(refresh_index(landed(spark, BEFORE), root, remove_missing=True)) == before


def test_folder_is_read_whole(spark, tmp_path):
    files = {"corpus/a b é.pdf": b"one", "corpus/_x/y.pdf": b"two", "corpus/sub/_z#1.pdf": b"\xff", "corpus/empty.pdf": b""}
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    got = {r["path"]: (bytes(r["content"]), r["length"]) for r in read_landed_files(spark, str(tmp_path)).collect()}
    assert got == {name: (content, len(content)) for name, content in files.items()}
