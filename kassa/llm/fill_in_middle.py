"""Fill-in-the-middle: texts rearranged so that a model learns to write a missing middle.

A text is cut at two line ends into prefix, middle and suffix and written with the middle last,
each part behind a mark of its own: ``<P>prefix<S>suffix<M>middle`` (form psm) or
``<S>suffix<P>prefix<M>middle`` (form spm). Where it is cut, and in which form it is written,
follows from a seed and the document's id alone.

Texts are read and written as compressed frames (``kassa.llm.frames``): line counts lead to the
frames that hold the two cuts, all others move as they are, and digests are taken piece by
piece. So texts stored once can be cut anew for every pass of a training.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.frames import FRAME, FRAMES, Frame, after_line, between, chars_before, framed, line_count, opened, packed, split_at

#: The marks of each form in their order.
MARKS = {"psm": [b"<P>", b"<S>", b"<M>"], "spm": [b"<S>", b"<P>", b"<M>"]}
#: The places of prefix, middle and suffix among the parts of each form; a plain text is one part.
PARTS = {"psm": (1, 3, 2), "spm": (2, 3, 1), "plain": (0,)}
REARRANGED = "struct<n_lines: bigint, form: string, prefix_chars: bigint, middle_chars: bigint, output: array<binary>>"


def _holds_mark(frames: list[Frame]) -> bool:
    """Whether a mark occurs in the text, also across two frames."""
    tail = b""
    for frame in frames:
        part = tail + opened(frame.data)
        if any(mark in part for mark in MARKS["psm"]):
            return True
        tail = part[-2:]
    return False


def rearranged(frames: list[Frame], doc_id: int | None, seed: int, rate: int, spm: int) -> tuple[int, str, int | None, int | None, list[bytes]]:
    """One framed text cut and rearranged: its lines, form, characters of prefix and middle, and
    the compressed frames of the output."""
    name = "" if doc_id is None else str(doc_id)
    one, other, chosen, order = struct.unpack(">4I", hashlib.sha256(f"{seed}:{name}".encode()).digest()[:16])
    n = line_count(frames)
    if not frames or chosen % 100 >= rate or _holds_mark(frames):
        return n, "plain", None, None, [f.data for f in frames]
    form = "spm" if order % 100 < spm else "psm"
    first, second = (after_line(frames, k) for k in sorted((one % (n + 1), other % (n + 1))))
    start, end = (0, 0), (len(frames), 0)
    prefix, middle, suffix = between(frames, start, first), between(frames, first, second), between(frames, second, end)
    marks = map(packed, MARKS[form])
    parts = [prefix, suffix, middle] if form == "psm" else [suffix, prefix, middle]
    before = chars_before(frames, first)
    output = [data for mark, part in zip(marks, parts, strict=True) for data in (mark, *part)]
    return n, form, before, chars_before(frames, second) - before, output


def restored(output: list[bytes], form: str) -> Iterator[bytes]:
    """The original text of an output, piece by piece."""
    for wanted in PARTS[form]:
        yield from (piece for part, piece in split_at(output, MARKS.get(form, [])) if part == wanted)


def _digest(pieces: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece)
    return digest.hexdigest()


def store(docs: DataFrame, size: int = FRAME) -> DataFrame:
    """doc_id and ``frames`` of every row of ``docs`` (doc_id, text): the text in frames of at
    most ``size`` bytes. A null or empty text has no frames; repeated rows stay; other columns
    are ignored."""
    kind = pa.list_(pa.struct({"data": pa.binary(), "chars": pa.int64(), "breaks": pa.int64()}))

    @F.arrow_udf(FRAMES)
    def frames(texts: pa.Array) -> pa.Array:
        return pa.array([[f._asdict() for f in framed(t.as_py() or "", size)] for t in texts], kind)

    return docs.select("doc_id", frames("text").alias("frames"))


def fill_in_middle(stored: DataFrame, seed: int, rate: int = 100, spm: int = 50) -> DataFrame:
    """Every stored text (``store``) rearranged.

    Of the texts, ``rate`` percent are rearranged, ``spm`` percent of these in form spm. The
    others are plain, as are empty texts and those that hold a mark themselves. Returns doc_id,
    ``n_lines``, ``form``, ``prefix_chars`` and ``middle_chars`` (characters; null if plain) and
    ``output``, the new text as compressed frames in order. A null id draws as an empty name;
    rows that repeat an id are cut at places of the same draws.
    """
    names = ("n_lines", "form", "prefix_chars", "middle_chars", "output")
    kind = pa.struct(dict(zip(names, (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary())), strict=True)))

    @F.arrow_udf(REARRANGED)
    def arranged(frames: pa.Array, ids: pa.Array) -> pa.Array:
        rows = ([Frame(**f) for f in fs.as_py()] for fs in frames)
        return pa.array([dict(zip(names, rearranged(r, i, seed, rate, spm), strict=True)) for r, i in zip(rows, ids.to_pylist(), strict=True)], kind)

    return stored.select("doc_id", arranged("frames", "doc_id").alias("new")).select("doc_id", "new.*")


def output_text(output: Column | str) -> Column:
    """The text of a column of compressed frames."""

    @F.arrow_udf("string")
    def text(output: pa.Array) -> pa.Array:
        return pa.array([b"".join(map(opened, frames.as_py())).decode("utf-8", "replace") for frames in output], pa.string())

    return text(output)


def output_sha256(output: Column | str) -> Column:
    """SHA-256 of the text of a column of compressed frames."""

    @F.arrow_udf("string")
    def sha256(output: pa.Array) -> pa.Array:
        return pa.array([_digest(map(opened, frames.as_py())) for frames in output], pa.string())

    return sha256(output)


def restored_sha256(output: Column | str, form: Column | str) -> Column:
    """SHA-256 of the original text, put together again from an output and its form."""

    @F.arrow_udf("string")
    def sha256(output: pa.Array, form: pa.Array) -> pa.Array:
        return pa.array([_digest(restored(frames.as_py(), f)) for frames, f in zip(output, form.to_pylist(), strict=True)], pa.string())

    return sha256(output, form)
