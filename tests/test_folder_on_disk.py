"""A real folder of book files, read and carried through to recommendations."""

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.text import strip_space
from shelfwise.operators.graph import connected_components
from shelfwise.plans.folder import recommend_from_files
from shelfwise.sources import files
from shelfwise.sources.folder import list_folder, read_folder


@pytest.fixture
def books(tmp_path):
    folder = tmp_path / "some books"
    folder.mkdir()
    (folder / "a.txt").write_bytes(b"red fox runs\r\n")
    (folder / "b é #1.txt").write_text("red fox sleeps", encoding="utf-8")
    (folder / "c.txt").write_text("blue whale")
    (folder / "notes.md").write_text("red fox runs")
    return folder


def test_plain_path_and_scheme_give_the_same_corpus(spark, books):
    want = {("a.txt", "red fox runs\n"), ("b é #1.txt", "red fox sleeps"), ("c.txt", "blue whale")}
    assert {tuple(r) for r in read_folder(spark, str(books)).collect()} == want
    assert {tuple(r) for r in read_folder(spark, f"file:{books}").collect()} == want


def test_every_file_name_and_empty_files_are_read(spark, tmp_path):
    names = ["_a.txt", ".b.txt", "50% off.txt", "a%20b.txt", "#1.txt", "c?d*{e}.txt", "q\\x.txt", "empty.txt", "é ü.txt", "x:y.txt"]
    for name in [*names, "other.TXT", "notes.md"]:
        (tmp_path / name).write_text("" if name == "empty.txt" else f"in {name}")
    (tmp_path / "sub.txt").mkdir()
    want = {(n, "" if n == "empty.txt" else f"in {n}") for n in names}
    for folder in (str(tmp_path), f"{tmp_path}/", f"file:{tmp_path}", f"file://{tmp_path}"):
        assert {tuple(r) for r in read_folder(spark, folder).collect()} == want
    listed = {r.path: r.length for r in list_folder(spark, str(tmp_path)).select("path", "length").collect()}
    assert len(listed) == len(names) + 2 and listed[f"{tmp_path}/empty.txt"] == 0


def test_files_are_dealt_into_groups(tmp_path, monkeypatch):
    monkeypatch.setattr(files, "TASK_BYTES", 100)
    monkeypatch.setattr(files, "OPEN_BYTES", 10)
    for i in range(20):
        (tmp_path / f"{i:02}.txt").write_text("x" * 40)
    groups = files.FolderReader({"path": str(tmp_path)}).partitions()
    assert [len(g.files) for g in groups] == [2] * 10


def test_missing_or_empty_folder_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_folder(spark, str(tmp_path / "none")).collect()
    with pytest.raises(FileNotFoundError):
        read_folder(spark, str(tmp_path)).collect()


def test_steps_read_each_others_output(spark, books, tmp_path):
    for _ in range(2):
        rows = recommend_from_files(spark, str(books), str(tmp_path / "out")).collect()
    assert {(r.doc1, r["rank"], r.doc2) for r in rows} == {("a.txt", 1, "b é #1.txt"), ("b é #1.txt", 1, "a.txt")}


def test_long_inner_space_is_stripped_quickly(spark):
    inner = "a" + " " * 1_000_000 + "b"
    df = spark.createDataFrame([(f" \u2003{inner}\x1c\n",)], "t string")
    assert df.select(strip_space(F.col("t"))).first()[0] == inner


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(3000).select(
        F.md5(F.col("id").cast("string")).alias("doc1"), F.md5((F.col("id") + 1).cast("string")).alias("doc2")
    )
    labels = connected_components(edges)
    assert labels.count() == 3001
    assert labels.select("label").distinct().count() == 1
