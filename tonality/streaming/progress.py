"""Keep a stream's progress cheaply, and work on several of its micro-batches at once.

Spark hands over one micro-batch after the other.  Where files are small, a batch is mostly
waiting: for plans, for files of progress, for single tasks.  :class:`BatchesInHand` lets the
next batches start while earlier ones are still at work, and does those that wait together.
"""

from __future__ import annotations

import json
import time
from collections import deque
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from threading import Condition

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tonality.sources.storage import Register, column_name, file_sizes, is_local, read_text

AT_ONCE = 2
TOGETHER = 64
TOGETHER_BYTES = 128 << 20
PAUSE = 2  # seconds without a new batch
FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
PLAIN_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
# A stream's list of files is written anew, as a whole, once in so many batches.
LIST_FILES = {"spark.sql.streaming.fileSource.log.compactInterval": "200"}
NO_CHECKSUMS = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}
# Compiling a plan takes longer than reading a few names with it.
NOT_COMPILED = {"spark.sql.codegen.wholeStage": "false"}


def start_stream(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, names_only: bool = False) -> StreamingQuery:
    """Start a stream that keeps its progress under ``checkpoint``.

    On a local disk, Spark's usual way of writing a progress file runs some twenty shell
    commands.  Plain files are renamed as safely there, with a few of them.  A way that the
    session has chosen itself is left alone.

    With ``names_only``, the stream has no state and only tells which files have arrived.  Then
    progress files need no checksum files beside them, which a RocksDB state store would.
    """
    settings = LIST_FILES | (NOT_COMPILED if names_only else {})
    if spark.conf.get(FILE_MANAGER, None) is None and is_local(spark, checkpoint):
        settings |= {FILE_MANAGER: PLAIN_FILES} | (NO_CHECKSUMS if names_only else {})
    settings = {name: value for name, value in settings.items() if spark.conf.get(name, None) is None}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        query = writer.option("checkpointLocation", checkpoint).start()
        # The list of files read is opened a little later than the rest.
        while query.isActive and query.status["message"].startswith("Initializing"):
            time.sleep(0.01)
        return query
    finally:
        for name in settings:
            spark.conf.unset(name)


class FilesOfBatches:
    """Tells which files a file stream's micro-batch consists of.

    The stream notes its files in the checkpoint before it hands a batch over.  Reading that note
    takes a few milliseconds, a Spark job on the batch's rows ten times as long.  The rows are asked
    only where there is no note that can be read.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.spark, self.checkpoint = spark, checkpoint
        self.last: tuple[int, int] = (-1, -1)  # a batch, and the number of its last note

    def _last_note(self, batch_id: int) -> int:
        if batch_id != self.last[0]:
            text = read_text(self.spark, f"{self.checkpoint}/offsets/{batch_id}") or ""
            self.last = batch_id, json.loads(text.rpartition("\n")[2])["logOffset"]
        return self.last[1]

    def _note(self, number: int) -> list[str]:
        # Now and then a note also repeats all earlier ones.
        folder = f"{self.checkpoint}/sources/0"
        text = read_text(self.spark, f"{folder}/{number}") or read_text(self.spark, f"{folder}/{number}.compact") or ""
        ending = f'"batchId":{number}}}'
        return [column_name(self.spark, json.loads(line)["path"]) for line in text.splitlines() if line.endswith(ending)]

    def of(self, batch: DataFrame, batch_id: int) -> list[str]:
        try:
            # A stream that was cut short may deliver the files of two notes at once.
            before = self._last_note(batch_id - 1) if batch_id else -1
            notes = [self._note(number) for number in range(before + 1, self._last_note(batch_id) + 1)]
        except (KeyError, TypeError, ValueError):
            notes = []
        if notes and all(notes):
            return [file for note in notes for file in note]
        return [row.path for row in batch.select("path").distinct().collect()]


@dataclass(frozen=True)
class Batch:
    """A micro-batch that waits, with the files that it consists of."""

    batch_id: int
    files: list[str]
    size: int
    work: Callable


def _batch_of_row(group: list[Batch]) -> Column:
    """Id of the batch that a row with a ``path`` belongs to."""
    if len(group) == 1:
        return F.lit(group[0].batch_id).cast("bigint").alias("batch_id")
    ids = json.dumps({file: batch.batch_id for batch in group for file in batch.files})
    return F.element_at(F.from_json(F.lit(ids), "map<string,bigint>"), F.col("path")).alias("batch_id")


class BatchesInHand:
    """Micro-batches of a stream that are at work or wait for it.

    ``prepare(batch_id)`` is called for one batch after the other and returns a batch's work.
    Up to ``at_once`` threads are at work.  A free thread takes the batches that wait and have
    the same work, up to ``together`` of them, or fewer if their files are large.  So a batch
    that comes alone is done at once and alone, and a backlog of small files needs few Spark jobs:
    the more batches have come without a pause, the more of them a thread waits for.

    The work is called with the rows that ``read`` reads from the files, the ids of the batches,
    and a column that tells a row's batch from its ``path``.  It may return a last step, which
    runs once all earlier batches are finished.

    Spark counts a batch as done when :meth:`take` returns, so the files of batches in hand
    are noted beside the checkpoint first.  If the stream is cut short, :meth:`resume` does
    those batches again.  The stream delivers the file of each row as ``path``.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, prepare: Callable[[int], Callable],
                 read: Callable[[list[str]], DataFrame], at_once: int = AT_ONCE, together: int = TOGETHER):
        self.spark, self.prepare, self.read = spark, prepare, read
        self.together, self.room = together, at_once * together
        self.notes = Register(spark, f"{checkpoint}/in-hand")
        self.delivered = FilesOfBatches(spark, checkpoint)
        self.pool = ThreadPoolExecutor(at_once)
        self.files: dict[int, list[str]] = {}
        self.waiting: deque[Batch] = deque()
        self.calls: deque[Future] = deque()
        self.latest: Future | None = None
        self.changed = Condition()
        self.in_a_row, self.last_came, self.ending = 0, 0.0, False

    def resume(self) -> None:
        """Do the batches that an earlier run had in hand when it was cut short."""
        self.files = {int(batch_id): files for batch_id, files in json.loads(self.notes.read() or "{}").items()}
        noted = sorted(self.files.items())
        for batch_id, files in noted:
            self._begin(batch_id, files, self.prepare(batch_id))
        if noted:
            self.finish()

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Begin a batch, as soon as there is room for it."""
        while self.calls and (len(self.calls) >= self.room or self.calls[0].done()):
            self.calls.popleft().result()
        work = self.prepare(batch_id)
        files = self.delivered.of(batch, batch_id)
        with self.changed:
            self.files[batch_id] = files
            noted = json.dumps(self.files)
        self.notes.replace(noted)
        self._begin(batch_id, files, work)

    def _begin(self, batch_id: int, files: list[str], work: Callable) -> None:
        batch = Batch(batch_id, files, sum(file_sizes(self.spark, files)), work)
        with self.changed:
            now = time.monotonic()
            self.in_a_row = self.in_a_row + 1 if now - self.last_came < PAUSE else 1
            self.last_came = now
            self.waiting.append(batch)
            self.changed.notify_all()
        # There is a call for each batch; those that find none waiting have nothing to do.
        self.calls.append(self.pool.submit(self._work_off))

    def _next_group(self) -> list[Batch]:
        group, size = [], 0
        while self.waiting and len(group) < self.together:
            size += self.waiting[0].size
            if group and (size > TOGETHER_BYTES or self.waiting[0].work is not group[0].work):
                break
            group.append(self.waiting.popleft())
        return group

    def _work_off(self) -> None:
        with self.changed:
            enough = min(self.together, self.in_a_row // 4)
            self.changed.wait_for(lambda: self.ending or not self.waiting or len(self.waiting) >= enough, PAUSE)
            group = self._next_group()
            if not group:
                return
            before, self.latest = self.latest, Future()
            done = self.latest
        try:
            rows = self.read([file for batch in group for file in batch.files])
            last_step = group[0].work(rows, [batch.batch_id for batch in group], _batch_of_row(group))
            if before is not None:
                before.result()
            if last_step is not None:
                last_step()
        except BaseException as error:
            done.set_exception(error)
            raise
        with self.changed:
            for batch in group:
                del self.files[batch.batch_id]
        done.set_result(None)

    def finish(self) -> None:
        """Wait for all batches in hand.  If one fails, it and those after it stay noted."""
        with self.changed:
            self.ending = True
            self.changed.notify_all()
        try:
            while self.calls:
                self.calls.popleft().result()
        finally:
            with self.changed:
                self.ending = False
                noted = json.dumps(self.files)
            self.notes.replace(noted)


class BatchStream:
    """A running stream whose batches are worked on by :class:`BatchesInHand`."""

    def __init__(self, query: StreamingQuery, batches: BatchesInHand):
        self.query, self.batches = query, batches

    def awaitTermination(self, timeout: float | None = None) -> bool | None:
        """Wait until the stream has ended and its batches are finished."""
        try:
            ended = self.query.awaitTermination(timeout)
        except StreamingQueryException:
            with suppress(Exception):  # the stream's own error says what went wrong first
                self._finish()
            raise
        if ended is not False:
            self._finish()
        return ended

    def _finish(self) -> None:
        try:
            self.batches.finish()
        except Exception as error:
            raise StreamingQueryException(f"A batch of the stream failed: {error}") from error
        finally:
            self.batches.pool.shutdown()

    def stop(self) -> None:
        self.query.stop()
        self._finish()

    def exception(self) -> StreamingQueryException | None:
        return self.query.exception()
