"""Large delimited files split over tasks, against reading each file from end to end; all text is made up."""

from __future__ import annotations

import io
import random

import pytest

from tonality.sources import records


def made_up_file(rng: random.Random, count: int) -> str:
    """Records with every kind of quote, line break and damage, the last one without a line end."""
    lines = ["a,b,c\n"]
    for i in range(count):
        inside = "".join(rng.choices(["a,b", '""', "\n", "\r\n", "text", "é "], k=rng.randint(0, 30)))
        lines.append(rng.choices([f"{i},plain,\n", f'{i},"{inside}",end\r\n', f'{i},"never closed,{i}\n', "\n",
                                  f'"{i}" ,closed too early\n'], [6, 4, 1, 1, 1])[0])
    return "".join(lines) + rng.choice(['last,1,2', '"open to the end'])


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    rng = random.Random(4)
    for i in range(5):
        mark = "\ufeff" if i % 2 else ""
        (folder / f"{i}.csv").write_bytes((mark + made_up_file(rng, 250)).encode())
    (folder / "empty.csv").write_bytes(b"")
    (folder / "notes.txt").write_text("not,to,be,read")
    return folder


@pytest.mark.parametrize("block_bytes", [90, 400, 3000, 1 << 20])
def test_blocks_give_the_records_of_whole_files(spark, folder, block_bytes):
    expected = set()
    for file in folder.glob("*.csv"):
        text = io.StringIO(file.read_bytes().decode(), newline="\n")
        expected |= {(file.name, i, tuple(fields), broken)
                     for i, (fields, broken) in enumerate(records.split_lines(text)) if i}
    spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    try:
        rows = records.read_records(spark, str(folder)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    found = [(r.path.rsplit("/", 1)[1], r.record_no, tuple(r.fields), r.broken) for r in rows]
    assert len(found) == len(expected) and set(found) == expected


def test_a_large_file_is_split_over_many_tasks(spark, tmp_path):
    (tmp_path / "large.csv").write_text("n,text\n" + "".join(f'{i},"two\nlines"\n' for i in range(400_000)))
    found = records.read_records(spark, str(tmp_path))
    tasks = found.selectExpr("spark_partition_id() AS task", "record_no").groupBy("task").count().collect()
    assert sum(t["count"] for t in tasks) == 400_000 and len(tasks) > 1
    assert found.where("fields[0] <> record_no - 1 OR fields[1] <> 'two\\nlines'").count() == 0
