"""Texts stored as independent zstandard frames that can be entered anywhere.

Every frame carries how many characters and line ends the text has up to its end. A place in
the text is found from these counts, and only the frame that holds it is decompressed. Frames in
a row are a valid zstandard stream, so parts of texts can be put in a new order by moving
frames; only a frame that a cut goes through is compressed again.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import zstandard

#: Bytes of text in a frame, at most.
FRAME = 64 * 1024
#: SQL type of a framed text.
FRAMES = "array<struct<data: binary, chars: bigint, breaks: bigint>>"

_writer = zstandard.ZstdCompressor(level=1)
_reader = zstandard.ZstdDecompressor()


class Frame(NamedTuple):
    """A compressed part of a text; ``chars`` and ``breaks`` count from the text's start to the
    frame's end."""

    data: bytes
    chars: int
    breaks: int


def packed(raw: bytes) -> bytes:
    return _writer.compress(raw)


def opened(data: bytes) -> bytes:
    return _reader.decompress(data)


def characters(raw: bytes) -> int:
    """Code points of UTF-8 bytes that begin and end between characters."""
    return len(raw.decode("utf-8", "surrogatepass"))


def framed(text: str, size: int = FRAME) -> list[Frame]:
    """The text as frames of at most ``size`` bytes, cut between characters."""
    raw = text.encode("utf-8", "surrogatepass")
    frames, start, chars, breaks = [], 0, 0, 0
    while start < len(raw):
        end = min(start + size, len(raw))
        while end < len(raw) and raw[end] & 0xC0 == 0x80:
            end -= 1
        part = raw[start:end]
        chars, breaks = chars + characters(part), breaks + part.count(b"\n")
        frames.append(Frame(packed(part), chars, breaks))
        start = end
    return frames


def line_count(frames: list[Frame]) -> int:
    """Lines of a framed text; a last one without a line end counts."""
    if not frames:
        return 0
    return frames[-1].breaks + (not opened(frames[-1].data).endswith(b"\n"))


def after_line(frames: list[Frame], lines: int) -> tuple[int, int]:
    """Where the text's first ``lines`` lines end: the frame and the byte within it."""
    if lines <= 0 or not frames:
        return 0, 0
    k = bisect_left(frames, lines, key=lambda f: f.breaks)
    if k == len(frames):
        return k, 0
    part, at = opened(frames[k].data), 0
    for _ in range(lines - (frames[k - 1].breaks if k else 0)):
        at = part.index(b"\n", at) + 1
    return (k, at) if at < len(part) else (k + 1, 0)


def chars_before(frames: list[Frame], place: tuple[int, int]) -> int:
    """Characters of the text before a place."""
    k, at = place
    return (frames[k - 1].chars if k else 0) + (characters(opened(frames[k].data)[:at]) if at else 0)


def between(frames: list[Frame], start: tuple[int, int], end: tuple[int, int]) -> list[bytes]:
    """The compressed frames of the text from one place to another. Whole frames are taken as
    they are; the ends of a cut frame become frames of their own."""
    (a, i), (b, j) = start, end
    if a == b:
        return [packed(opened(frames[a].data)[i:j])] if i < j else []
    head = packed(opened(frames[a].data)[i:]) if i else frames[a].data
    tail = [packed(opened(frames[b].data)[:j])] if j else []
    return [head, *(f.data for f in frames[a + 1 : b]), *tail]


def split_at(frames: Iterable[bytes], marks: list[bytes]) -> Iterator[tuple[int, bytes]]:
    """The text of compressed frames, piece by piece, cut at each mark's first occurrence after
    the one before: pairs of the number of marks passed and a piece of text. Marks may
    span frames and are left out."""
    passed, held = 0, b""
    for data in frames:
        held += opened(data)
        while passed < len(marks) and (at := held.find(marks[passed])) >= 0:
            yield passed, held[:at]
            held = held[at + len(marks[passed]) :]
            passed += 1
        keep = len(marks[passed]) - 1 if passed < len(marks) else 0
        if len(held) > keep:
            yield passed, held[: len(held) - keep]
            held = held[len(held) - keep :]
    yield passed, held
