"""Groups of equal texts against one window in SQL, on odd made-up rows and on the test tables."""

from __future__ import annotations

import duckdb
import pytest

from tonality.llm import exact_copies


def test_groups_equal_those_of_sql(spark, medium_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{medium_dir}/documents.parquet')")
    expected = con.execute(exact_copies.EXACT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, exact_copies.document_copies(spark, medium_dir).collect())) == sorted(expected)


@pytest.mark.parametrize("fan_in", [2, 16])
def test_one_row_of_each_group_stays(spark, monkeypatch, fan_in):
    monkeypatch.setattr(exact_copies, "FAN_IN", fan_in)
    long = "a b" * 100_000
    texts = [(5, "x y"), (4, "xy"), (3, " x\ty"), (2, "x  y"), (7, None), (6, ""), (8, " "), (None, "x   y"), (None, "z"),
             (9, long), (9, long), (10, "x\u00a0y")] + [(i, "many") for i in range(100, 160)]
    rows = spark.createDataFrame([(i, t, 1, "r") for i, t in texts], "doc_id bigint, text string, run int, digest string")
    found = exact_copies.find_exact_copies(rows.repartition(13)).collect()
    groups = {}
    for row in found:
        groups.setdefault(row.text_sha256, []).append(row)
    summary = sorted((len(g), g[0].group_size, str(g[0].keep_id), sum(r.kept for r in g)) for g in groups.values())
    # The longest of "x y" has no id, but takes part as the longest.
    assert summary == [(1, 1, "10", 1), (1, 1, "None", 1), (2, 2, "9", 1), (3, 3, "8", 1), (5, 5, "None", 1), (60, 60, "100", 1)]
    assert exact_copies.find_exact_copies(rows.limit(0)).count() == 0
