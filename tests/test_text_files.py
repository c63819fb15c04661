"""Numbered lines of raw text files, and tables as tab-separated text. All contents are made up."""

import gzip

import pytest

from veriyol.plans.register import load_register_files
from veriyol.sources.register import read_register_text
from veriyol.sources.text_files import read_numbered_lines
from veriyol.sources.tsv import read_tsv, write_tsv

FILES = {"a": b"".join(b"%d x\r\n" % n for n in range(3000)), "b": b"\n\n\xc3\xa7a\n" * 400 + b"no line end",
         "c": b"\n", "empty": b"", "long": b"y" * 9000 + b"\nz\n", "mark": b"\xef\xbb\xbfone\ntwo\nthree\n"}


@pytest.fixture
def small_splits(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "10"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def expected_lines(content):
    lines = content.split(b"\n")
    lines = lines[:-1] if lines[-1] == b"" else lines
    start, out = 0, []
    for number, line in enumerate(lines, 1):
        out.append((number, start, line.removeprefix(b"\xef\xbb\xbf").decode()))
        start += len(line) + 1
    return out


def read(spark, path):
    rows = {}
    for r in read_numbered_lines(spark, str(path)).collect():
        rows.setdefault(r.file.rsplit("/", 1)[1], []).append((r.line_no, r.start_byte, r.line))
    return {name: sorted(found) for name, found in rows.items()}


def test_lines_keep_their_place_however_files_are_split(spark, tmp_path, small_splits):
    for name, content in FILES.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "packed.gz").write_bytes(gzip.compress(FILES["a"]))
    wanted = {name: expected_lines(content) for name, content in FILES.items() if content}
    wanted["packed.gz"] = expected_lines(FILES["a"])
    assert read(spark, tmp_path) == wanted
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100m")
    assert read(spark, tmp_path) == wanted


def test_rejected_lines_of_raw_files_can_be_found(spark, tmp_path, small_splits):
    folder = tmp_path / "in" / "file_name=2026-01-01"
    folder.mkdir(parents=True)
    (folder / "part-0.txt").write_bytes(b"uid\tfirst\n7\tANA\r\n#####\n" + b"8\tn\n" * 900 + b"\n")
    rows = {r.line_no: r for r in load_register_files(spark, str(tmp_path / "in")).collect()}
    assert [rows[n].kind for n in (1, 2, 3, 4, 904)] == ["header", "record", "rejected", "record", "rejected"]
    assert (rows[2].uid, rows[3].uid, rows[904].start_byte) == (7, None, 23 + 900 * 4)
    assert {r.file_name for r in rows.values()} == {"2026-01-01"}
    records, rejected = read_register_text(spark, str(folder))
    assert records.count() == 901 and {r.line_no for r in rejected.collect()} == {3, 904}


def test_tsv_gives_every_value_back(spark, tmp_path):
    rows = [(1, "a\\tb", "\\", " x "), (2, "\t\n\r\0\\n", "\\\\t", '"q"'), (3, None, None, "uid"),
            (4, "#c", "'", "e\u0301\x01\x85 "), (4, "#c", "'", "e\u0301\x01\x85 ")]
    schema = "uid long, a string, b string, c string"
    write_tsv(spark.createDataFrame(rows, schema).repartition(3), f"{tmp_path}/t")
    parts = sorted((tmp_path / "t").glob("part-*"))
    assert all(p.read_bytes().startswith(b"uid\ta\tb\tc\n") for p in parts)
    # The same files joined end to end, so that header lines stand in the middle.
    (tmp_path / "joined").mkdir()
    (tmp_path / "joined" / "all.tsv").write_bytes(b"".join(p.read_bytes() for p in parts))
    for path in ("t", "joined"):
        assert sorted(map(tuple, read_tsv(spark, f"{tmp_path}/{path}", schema).collect())) == rows
