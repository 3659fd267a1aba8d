"""Helpers that the corpus operators share: stored intermediates and bounded batches."""

from __future__ import annotations

import ctypes
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Characters that a worker handles at once.
PORTION = 1_000_000
#: Whether Spark deletes the shuffle files of a frame planned under this setting once it has run.
SHUFFLES_GO = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that a lost executor costs no
    recomputation of what came before. Shuffled data that led to it is deleted at once, not when
    the session next collects garbage. Only a local session may go without that folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="kassa-checkpoints-"))
    conf, before = df.sparkSession.conf, df.sparkSession.conf.get(SHUFFLES_GO, "false")
    conf.set(SHUFFLES_GO, "true")
    try:
        planned = df.select("*")
    finally:
        conf.set(SHUFFLES_GO, before)
    return planned.checkpoint()


def released() -> None:
    """Give the memory that a task no longer uses back to the system: Python workers stay open for
    later tasks, and several of them share an executor's memory."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)


def portions(texts: Iterable[str | None] | pa.Array, size: int = PORTION) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``size`` characters; null becomes empty. A longer
    text is a list of its own. Those of an Arrow array are read as they are needed."""
    part: list[str] = []
    held = 0
    for text in texts:
        text = (text.as_py() if isinstance(text, pa.Scalar) else text) or ""
        if part and held + len(text) > size:
            yield part
            part, held = [], 0
        part.append(text)
        held += len(text)
    if part:
        yield part
