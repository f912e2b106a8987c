"""Delimited text round trips, the export record splitter and the scoring stream."""

from __future__ import annotations

import csv
import io
import os
import zipfile
from datetime import datetime

from hypothesis import given
from hypothesis import strategies as st
from tonality.sources import delimited, records, tables


def split(text: str) -> list:
    return list(records.split_lines(io.StringIO(text, newline="\n")))


def test_tsv_round_trip_keeps_odd_text(spark, scratch):
    # Made-up rows with padding, tabs, quotes, line breaks, empty strings and nulls.
    rows = [(1, "  padded  ", "a\tb", 0.5, 'say "hi"'), (2, "line\nbreak\r\nend", "", None, None),
            (3, "", None, -0.25, "Neutral"), (4, None, "x", 1.0, "")]
    df = spark.createDataFrame(rows, tables.LABELLED_SCHEMA)
    path = os.path.join(scratch, "roundtrip")
    delimited.write_delimited(df, path)
    back = delimited.read_delimited(spark, path, tables.LABELLED_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_split_records_handles_quotes_and_broken_lines():
    # Made-up CSV text: BOM, CRLF, quoted comma and line break, an unclosed quote.
    text = ('\ufeffa,b,c\r\n1,"x, y",3\r\n2,"multi\r\nline",4\n'
            '5,"never closed,6\n7,,"" \n8,"q ""in"" q",9\n')
    recs = split(text)
    assert recs[0] == (["a", "b", "c"], False)
    assert recs[1] == (["1", "x, y", "3"], False)
    assert recs[2] == (["2", "multi\r\nline", "4"], False)
    assert recs[3][1] is True
    # A space after the closing quote means that the field was never closed.
    assert recs[4][1] is True
    assert recs[5] == (["8", 'q "in" q', "9"], False)


@given(st.lists(st.lists(st.text(), min_size=1, max_size=4), max_size=6), st.sampled_from(["\n", "\r\n"]))
def test_split_records_reads_what_a_csv_writer_wrote(rows, line_end):
    out = io.StringIO()
    csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator=line_end).writerows(rows)
    assert split(out.getvalue()) == [(row, False) for row in rows]
