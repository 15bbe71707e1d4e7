"""Zstandard files with one frame per record and a shared dictionary in a leading skippable frame.

This is the `.warc.zst` layout. Random access to a record requires only its offset and the dictionary.
The frame format is specified in RFC 8878.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple

import zstandard

_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_SKIPPABLE_HEADER = struct.Struct("<II")
_RUN_LENGTH_BLOCK = 1
_CHECKSUM_FLAG = 0b100

_DICTIONARY_BYTES = 64 << 10
_TRAINING_RECORDS = 500
_TRAINING_BYTES_PER_RECORD = 16 << 10


class CorruptArchiveError(ValueError):
    """Raised when a frame or record is malformed."""


@dataclass(frozen=True)
class Frame:
    """The decompressed `content` of the frame at `offset`, or an error message in `fault` if unreadable."""

    offset: int
    content: bytes | None = None
    fault: str | None = None


class FileSplit(NamedTuple):
    """A byte range of frames from `start` up to `end` (EOF if None), and its dictionary frame's offset."""

    start: int = 0
    end: int | None = None
    dictionary_at: int | None = None


WHOLE_FILE = FileSplit()


class FrameWriter:
    """Compresses records with a dictionary trained on `samples`, or without one if there are too few."""

    def __init__(self, stream: BinaryIO, samples: list[bytes], level: int) -> None:
        self._stream = stream
        dictionary = _train_dictionary(samples)
        if dictionary is not None:
            compressed_dict = zstandard.compress(dictionary.as_bytes())
            stream.write(
                _SKIPPABLE_HEADER.pack(_DICTIONARY_MAGIC, len(compressed_dict))
                + compressed_dict
            )
        self._compressor = zstandard.ZstdCompressor(
            level, dictionary, write_checksum=True
        )

    def write(self, record: bytes) -> None:
        self._stream.write(self._compressor.compress(record))


def _train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    samples = [
        sample[:_TRAINING_BYTES_PER_RECORD] for sample in samples[:_TRAINING_RECORDS]
    ]
    dict_size = min(_DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    try:
        return zstandard.train_dictionary(dict_size, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def read_frames(
    stream: BinaryIO, max_bytes: int, split: FileSplit = WHOLE_FILE
) -> Iterator[Frame]:
    """Stream the data frames of a split, one in memory at a time, each limited to `max_bytes`.

    Frame boundaries come from block headers, so reading continues past a frame that can't be decoded.
    If the framing itself or the dictionary is corrupt, iteration ends with a frame that has `fault` set.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = split.start
    try:
        if split.dictionary_at is not None:
            stream.seek(split.dictionary_at)
            decompressor = _build_dictionary_decompressor(
                _read_next_frame(stream, max_bytes), max_bytes
            )
        stream.seek(offset)
        while offset != split.end and (frame := _read_next_frame(stream, max_bytes)):
            if frame.startswith(zstandard.FRAME_HEADER):
                yield _decode_frame(frame, offset, decompressor, max_bytes)
            elif _read_magic(frame) == _DICTIONARY_MAGIC:
                decompressor = _build_dictionary_decompressor(frame, max_bytes)
            offset += len(frame)
    except (CorruptArchiveError, zstandard.ZstdError) as error:
        yield Frame(offset, fault=str(error))


def find_splits(
    stream: BinaryIO, max_bytes: int, split_bytes: int
) -> Iterator[FileSplit]:
    """Yield frame-aligned splits of about `split_bytes` each, without decoding any records.

    This follows block headers, since scanning for the magic number would also match an archive nested
    in a record. Splitting stops at the first corruption, which the last split's reader then reports.
    """
    split = WHOLE_FILE
    offset = 0
    dictionary_offset = None
    with suppress(CorruptArchiveError, zstandard.ZstdError):
        while frame := _read_next_frame(stream, max_bytes):
            if offset - split.start >= split_bytes:
                yield split._replace(end=offset)
                split = FileSplit(offset, None, dictionary_offset)
            if _read_magic(frame) == _DICTIONARY_MAGIC:
                _build_dictionary_decompressor(frame, max_bytes)
                dictionary_offset = offset
            offset += len(frame)
    yield split


def _read_magic(frame: bytes) -> int:
    return int.from_bytes(frame[:4], "little")


def _read_next_frame(stream: BinaryIO, max_bytes: int) -> bytes:
    """Return the raw bytes of the next data or skippable frame, or empty bytes at EOF."""
    if not (magic := stream.read(4)):
        return b""
    if magic == zstandard.FRAME_HEADER:
        return _read_frame_remainder(stream, max_bytes)
    if _read_magic(magic) not in _SKIPPABLE_MAGICS:
        raise CorruptArchiveError("no Zstandard frame starts here")
    header = magic + _read_exact(stream, 4)
    return header + _read_exact(
        stream, _check_size_limit(_SKIPPABLE_HEADER.unpack(header)[1], max_bytes)
    )


def _read_frame_remainder(stream: BinaryIO, max_bytes: int) -> bytearray:
    frame = bytearray(zstandard.FRAME_HEADER + _read_exact(stream, 1))
    has_checksum = frame[-1] & _CHECKSUM_FLAG
    frame += _read_exact(stream, zstandard.frame_header_size(frame) - len(frame))
    is_last = False
    while not is_last:
        frame += _read_exact(stream, 3)
        header = int.from_bytes(frame[-3:], "little")
        is_last = header & 1
        block_type = header >> 1 & 3
        block_size = header >> 3
        frame += _read_exact(
            stream, 1 if block_type == _RUN_LENGTH_BLOCK else block_size
        )
        _check_size_limit(len(frame), max_bytes)
    return frame + _read_exact(stream, 4 if has_checksum else 0)


def _decode_frame(
    frame: bytes, offset: int, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> Frame:
    try:
        return Frame(offset, _decompress(frame, decompressor, max_bytes))
    except (CorruptArchiveError, zstandard.ZstdError) as error:
        return Frame(offset, fault=str(error))


def _build_dictionary_decompressor(
    frame: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    dict_data = frame[_SKIPPABLE_HEADER.size :]
    if dict_data.startswith(zstandard.FRAME_HEADER):
        dict_data = _decompress(dict_data, zstandard.ZstdDecompressor(), max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_data))


def _decompress(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    _check_size_limit(zstandard.frame_content_size(frame), max_bytes)
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _check_size_limit(size: int, max_bytes: int) -> int:
    if size > max_bytes:
        raise CorruptArchiveError(f"a frame has more than {max_bytes} bytes")
    return size


def _read_exact(stream: BinaryIO, size: int) -> bytes:
    content = stream.read(size)
    if len(content) < size:
        raise CorruptArchiveError("the file ends inside a frame")
    return content
