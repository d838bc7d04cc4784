"""Tests for exporting and scanning directories with one file per document."""

from acervo.sources import files
from tests.support import collect_sorted_rows


def export(spark, root, paths, flat=False):
    blobs_df = spark.createDataFrame(
        [(path, b"x") for path in paths], "blob_path string, content binary"
    )
    return dict(collect_sorted_rows(files.export_files(blobs_df, str(root), flat)))


def test_export_rejects_invalid_file_paths(spark, tmp_path):
    invalid = ["../escape.txt", "/absolute.txt", "a//b", "a/./b", "a/", "", "nul\0"]
    too_long = ["é" * 128, "d/" * 2100 + "f"]
    rejected = export(
        spark, tmp_path / "the root", [*invalid, *too_long, "both", "both/file"]
    )
    expected = dict.fromkeys(invalid, "invalid_path") | dict.fromkeys(
        too_long, "too_long"
    )
    assert rejected == expected | {"both": "is_folder"}
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == [
        tmp_path / "the root/both/file"
    ]


def test_flat_export_and_json_scan_exclude_nested_files(spark, tmp_path):
    assert export(spark, tmp_path, ["a.json", "sub/b.json"], flat=True) == {
        "sub/b.json": "nested"
    }
    export(spark, tmp_path, ["folder.json/c.json"])
    assert collect_sorted_rows(
        files.scan_json_documents(spark, tmp_path), "source_file"
    ) == [("a.json",)]


def test_missing_directory_returns_empty_manifest(spark, tmp_path):
    assert (
        collect_sorted_rows(files.scan_file_manifest(spark, tmp_path / "missing")) == []
    )


def test_prefix_matches_partial_path_segment(spark, tmp_path):
    export(spark, tmp_path, ["s/ab/1.TXT", "s/a.txt", "s/b/2.txt", "s/a/3.md"])
    manifest_df = files.scan_file_manifest(spark, tmp_path, prefix="s/a", suffix=".txt")
    assert collect_sorted_rows(manifest_df, "blob_path") == [
        ("s/a.txt",),
        ("s/ab/1.TXT",),
    ]


def test_unreadable_file_returns_empty_text(spark, tmp_path):
    manifest_df = spark.createDataFrame([("vanished.txt",)], "blob_path string")
    assert collect_sorted_rows(files.scan_whole_text(manifest_df, tmp_path)) == [
        ("vanished.txt", "")
    ]


def test_flat_directory_listing_is_paginated(spark, tmp_path, monkeypatch):
    names = [
        ".dotted",
        "_underscored",
        *(f"{n}.txt" for n in range(files.NAMES_IN_MEMORY + 5)),
    ]
    for name in names:
        (tmp_path / name).touch()
    monkeypatch.setattr(files, "FILES_PER_TASK", 500)
    manifest_df = files.scan_file_manifest(spark, tmp_path)
    assert collect_sorted_rows(manifest_df, "blob_path", "n_bytes") == [
        (name, 0) for name in sorted(names)
    ]
    assert manifest_df.rdd.getNumPartitions() >= len(names) // 500
