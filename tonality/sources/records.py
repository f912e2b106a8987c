"""Records of delimited text files, with large files split over many tasks.

The dialect: headed, UTF-8 with an optional byte-order mark, LF or CRLF line ends, fields
that may be quoted with ``"`` and then hold separators, doubled quotes and line breaks.
A quote that is never properly closed (a ``"`` inside a quoted field with anything but a
separator, a line end or another ``"`` after it, or the end of the file) makes a record
broken.  A broken record ends with the line that it started on, and reading goes on with
the next line, so one bad line never swallows the records after it.

Spark cuts large files into blocks at any line end, also inside a quoted field.  Whether a
block starts inside one can't be seen from the block.  So every block is first read both
ways, as if it started at a record and as if it started inside quotes.  One pass over the
blocks of a file then tells which way is true, and how many records come before.  Then each
task splits its own block.  A record that lies across blocks is put together from its parts.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.session import work_path

RECORD_SCHEMA = "path string, record_no bigint, fields array<string>, broken boolean"
PART_SCHEMA = "path string, record_no bigint, start bigint, part string"
BLOCK_SCHEMA = ("path string, start bigint, way string, closed boolean, ended boolean, open boolean, "
                "records bigint, records_if_broken bigint")
ENTRY_SCHEMA = "path string, start bigint, inside boolean, ends_inside boolean, before bigint"
BATCH_RECORDS = 10_000
DONE, OPEN, BROKEN = "done", "open", "broken"


class Dialect:
    """Splits lines, which keep their line ends, into records of fields."""

    def __init__(self, sep: str = ","):
        quoted = '[^"]*+(?:""[^"]*+)*+'
        end = rf"({re.escape(sep)}|\r?\n|\Z)"
        self.sep = sep
        self.field = re.compile(rf'(?:"({quoted})"|(?!")((?:[^{re.escape(sep)}\r\n]|\r(?!\n))*+)){end}')
        self.closing = re.compile(f'{quoted}"{end}')
        self.inside = re.compile(quoted)

    def after(self, line: str, inside: bool) -> str:
        """Where a record stands after a line that starts at its first field, or inside a quoted one."""
        if '"' not in line:
            return OPEN if inside else DONE
        at = 0
        if inside:
            closing = self.closing.match(line)
            if closing is None:
                return OPEN if self.inside.fullmatch(line) else BROKEN
            if closing[1] != self.sep:
                return DONE
            at = closing.end()
        while field := self.field.match(line, at):
            if field[3] != self.sep:
                return DONE
            at = field.end()
        return OPEN if line[at] == '"' and self.inside.fullmatch(line, at + 1) else BROKEN

    def fields(self, record: str) -> list[str | None]:
        """Fields of a whole record; empty ones are null unless they are quoted."""
        if '"' not in record:
            return [value or None for value in record.removesuffix("\n").removesuffix("\r").split(self.sep)]
        found, at, end = [], 0, self.sep
        while end == self.sep:
            field = self.field.match(record, at)
            quoted, plain, end = field.groups()
            found.append(plain or None if quoted is None else quoted.replace('""', '"'))
            at = field.end()
        return found

    def records(self, lines: Iterable[str], closes: bool = False) -> Iterator[tuple[list[str], str]]:
        """(lines, done or broken) of each record in turn; empty lines are left out.

        A record still open after the last line is broken, unless ``closes`` says that
        the lines to come close it; then it comes last, as open.
        """
        lines, again = iter(lines), deque()

        def following() -> str | None:
            return again.popleft() if again else next(lines, None)

        while (line := following()) is not None:
            if line in ("\n", "\r\n"):
                continue
            taken, state = [line], self.after(line, False)
            while state == OPEN and (more := following()) is not None:
                taken.append(more)
                state = self.after(more, True)
            if state == DONE or state == OPEN and closes:
                yield taken, state
            else:
                yield taken[:1], BROKEN
                again.extendleft(reversed(taken[1:]))

    def parsed(self, taken: list[str], state: str) -> tuple[list[str | None], bool]:
        """(fields, broken) of a record; a broken one has its whole line as its only field."""
        return ([taken[0].rstrip("\r\n")], True) if state == BROKEN else (self.fields("".join(taken)), False)


@cache
def dialect(sep: str) -> Dialect:
    """The rules for a separator, compiled once in a process."""
    return Dialect(sep)


def split_lines(lines: Iterable[str], sep: str = ",") -> Iterator[tuple[list[str | None], bool]]:
    """(fields, broken) of each record of a whole text, header included, holding one record at a time."""
    rules = dialect(sep)
    for taken, state in rules.records(_without_mark(lines)):
        yield rules.parsed(taken, state)


def _without_mark(lines: Iterable[str]) -> Iterator[str]:
    for i, line in enumerate(lines):
        if i == 0 and line.startswith("\ufeff"):
            line = line[1:]
        if line:
            yield line if line.endswith("\n") else line + "\n"


def physical_lines(lines: DataFrame) -> DataFrame:
    """(line, path, start) of a text scan or stream: lines with the file and the block they come from."""
    return lines.select(F.col("value").cast("binary").alias("line"), F.col("_metadata.file_path").alias("path"),
                        F.col("_metadata.file_block_start").alias("start"))


@cache
def _bytes_of(spark: SparkSession, size: str) -> int:
    return int(spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size))


def uncut_size(spark: SparkSession) -> int:
    """Files of at most this many bytes are never cut into blocks."""
    return min(_bytes_of(spark, spark.conf.get(f"spark.sql.files.{name}")) for name in ("openCostInBytes", "maxPartitionBytes"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[str]]]:
    # (path, start and what else is constant in a block, its lines); a scan gives a block's lines in order.
    def rows() -> Iterator[tuple]:
        for batch in batches:
            line, *others = (column.to_pylist() for column in batch.columns)
            yield from zip(line, *others)

    for key, group in groupby(rows(), lambda row: row[1:]):
        lines = (row[0].decode("utf-8", errors="replace") + "\n" for row in group)
        yield key, _without_mark(lines) if key[1] == 0 else lines


def in_batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows of a schema like those above, as Arrow batches of bounded length."""
    types = {"bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "array<string>": pa.list_(pa.string())}
    fields = [column.split() for column in schema.split(", ")]
    waiting: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(values, types[kind]) for values, (_, kind) in zip(zip(*waiting), fields)],
                                          [name for name, _ in fields])

    for row in rows:
        waiting.append(row)
        if len(waiting) == BATCH_RECORDS:
            yield batch()
            waiting.clear()
    if waiting:
        yield batch()


def _read_both_ways(lines: list[str], rules: Dialect) -> Iterator[tuple]:
    """(way, closed, ended, open, records, records_if_broken) of a block, from a record and from inside quotes."""
    head, state = 0, OPEN
    while state == OPEN and head < len(lines):
        state = rules.after(lines[head], True)
        head += 1
    for way, first in (("record", 0), ("quotes", head)):
        count, open_lines = 0, []
        if way == "record" or state == DONE:
            for taken, ending in rules.records(lines[first:], closes=True):
                count += 1
                open_lines = taken if ending == OPEN else []
        if_broken = count - 1 + sum(1 for _ in rules.records(open_lines)) if open_lines else count
        yield way, state == DONE, state != OPEN, bool(open_lines), count, if_broken


def _true_ways(blocks: pd.DataFrame) -> pd.DataFrame:
    """How each block of a file really starts, given both readings of every block."""
    ways = {way: rows.sort_values("start").to_dict("records") for way, rows in blocks.groupby("way")}
    count = len(ways["record"])
    # Does a quote that is open at the start of a block get closed, there or later?
    closes = [False] * (count + 1)
    for i in reversed(range(count)):
        inside = ways["quotes"][i]
        closes[i] = inside["closed"] if inside["ended"] else closes[i + 1]
    found, inside, before = [], False, 0
    for i in range(count):
        block = ways["quotes" if inside else "record"][i]
        ends_inside = closes[i + 1] and (block["open"] or inside and not block["ended"])
        found.append((block["path"], block["start"], inside, ends_inside, before))
        before += block["records"] if ends_inside else block["records_if_broken"]
        inside = ends_inside
    return pd.DataFrame(found, columns=[c.split()[0] for c in ENTRY_SCHEMA.split(", ")])


def block_entries(lines: DataFrame, sep: str) -> DataFrame:
    """(path, start, inside, ends_inside, before) of each block: whether it starts and ends inside quotes, and how
    many records of the file begin before it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = dialect(sep)
        yield from in_batches(((*key, *found) for key, block in _blocks(batches)
                                for found in _read_both_ways(list(block), rules)), BLOCK_SCHEMA)

    # Two rows for each block of a file meet in one task.
    found = lines.mapInArrow(read, BLOCK_SCHEMA).groupBy("path").applyInPandas(_true_ways, ENTRY_SCHEMA)
    path = work_path(lines.sparkSession, "file-blocks")
    found.write.parquet(path)
    return lines.sparkSession.read.schema(ENTRY_SCHEMA).parquet(path)


def _split_block(block: Iterator[str], inside: bool, ends_inside: bool, before: int,
                 rules: Dialect) -> Iterator[tuple[int, list[str], str]]:
    """(number, lines, state) of the records of a block; parts of records that lie across blocks are open."""
    if inside:
        head = []
        for line in block:
            head.append(line)
            if rules.after(line, True) != OPEN:
                break
        yield before - 1, head, OPEN
    for number, (taken, state) in enumerate(rules.records(block, ends_inside), before):
        yield number, taken, state


def split_files(lines: DataFrame, sep: str = ",", cut: bool = True) -> DataFrame:
    """(path, record_no, fields, broken) of all records of :func:`physical_lines`, numbered from 1 after the header.

    ``cut`` says whether a file may have several blocks; otherwise one pass is enough.
    """
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = dialect(sep)
        yield from in_batches(
            ((path, number, *rules.parsed(taken, state)) for (path, _, *entry), block in _blocks(batches)
             for number, taken, state in _split_block(block, *entry, rules) if number and state != OPEN), RECORD_SCHEMA)

    if not cut:
        entry = [F.lit(False).alias("inside"), F.lit(False).alias("ends_inside"), F.lit(0).alias("before")]
        return lines.select("*", *entry).mapInArrow(whole, RECORD_SCHEMA)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = dialect(sep)
        yield from in_batches(
            ((path, number, start, "".join(taken)) for (path, start, *entry), block in _blocks(batches)
             for number, taken, state in _split_block(block, *entry, rules) if number and state == OPEN), PART_SCHEMA)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = dialect(sep)
        yield from in_batches(((path, number, rules.fields(text), False) for batch in batches
                                for path, number, text in zip(*(c.to_pylist() for c in batch.columns))), RECORD_SCHEMA)

    # One short row for each block of a file, so they fit wherever the blocks themselves do.
    entries = block_entries(lines, sep)
    columns = ["line", "path", "start", "inside", "ends_inside", "before"]
    records = lines.join(F.broadcast(entries), ["path", "start"]).select(columns).mapInArrow(whole, RECORD_SCHEMA)
    across = entries.where("inside or ends_inside")
    if across.isEmpty():
        return records
    # Only the blocks on either side of such a record are read again.
    texts = (lines.join(F.broadcast(across), ["path", "start"]).select(columns).mapInArrow(parts, PART_SCHEMA)
             .groupBy("path", "record_no").agg(F.array_sort(F.collect_list(F.struct("start", "part"))).alias("parts"))
             .select("path", "record_no", F.array_join("parts.part", "").alias("text")))
    return records.unionByName(texts.mapInArrow(joined, RECORD_SCHEMA))


def read_records(spark: SparkSession, folder: str, sep: str = ",", pattern: str = "*.csv") -> DataFrame:
    """Records of all files of a folder whose names fit ``pattern``; see :func:`split_files`."""
    # Only names and sizes are read.
    sizes = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).agg(F.max("length")).first()
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", pattern).text(folder)
    return split_files(physical_lines(lines), sep, cut=(sizes[0] or 0) > uncut_size(spark))
