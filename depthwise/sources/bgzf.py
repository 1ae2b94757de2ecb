"""Blocked gzip: files of gzip blocks of at most 64 KB, which can be read from any block on.

A place in such a file is a virtual offset: the position of a block in the upper bits, and in the lower 16 a
position in the block's data.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

#: Bytes of data in a block; even data that can't be compressed fits a block then.
BLOCK_BYTES = 0xFF00
_HEAD = struct.Struct("<4BI2BH2BHH")
_TAIL = struct.Struct("<II")


def block(data: bytes, level: int = 6) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, -15)
    packed = packer.compress(data) + packer.flush()
    size = _HEAD.size + len(packed) + _TAIL.size
    return _HEAD.pack(31, 139, 8, 4, 0, 0, 255, 6, 66, 67, 2, size - 1) + packed + _TAIL.pack(zlib.crc32(data), len(data))


def blocks(data: bytes) -> bytes:
    """Data of any length as blocks one after the other."""
    return b"".join(block(data[at : at + BLOCK_BYTES]) for at in range(0, len(data), BLOCK_BYTES))


#: An empty block marks the end of a file.
END = block(b"")


def read_blocks(file: BinaryIO, first: int = 0, last: int | None = None) -> Iterator[tuple[int, bytes]]:
    """Position and data of each block from virtual offset `first` up to `last`, cut to these offsets."""
    at = first >> 16
    file.seek(at)
    while last is None or at < last >> 16 or (at == last >> 16 and last & 0xFFFF):
        head = file.read(12)
        if not head:
            return
        if len(head) < 12 or head[:4] != b"\x1f\x8b\x08\x04":
            raise ValueError(f"no gzip block at position {at}")
        extra = file.read(struct.unpack_from("<H", head, 10)[0])
        size, field = None, 0
        while field < len(extra):
            kind, length = extra[field : field + 2], struct.unpack_from("<H", extra, field + 2)[0]
            if kind == b"BC":
                size = 1 + struct.unpack_from("<H", extra, field + 4)[0]
            field += 4 + length
        if size is None:
            raise ValueError("gzip file without blocks of known size")
        packed = file.read(size - 12 - len(extra))
        data = zlib.decompress(packed[:-8], -15)
        if zlib.crc32(data) != struct.unpack_from("<I", packed, len(packed) - 8)[0]:
            raise ValueError(f"damaged gzip block at position {at}")
        end = last & 0xFFFF if last is not None and at == last >> 16 else len(data)
        yield at, data[first & 0xFFFF if at == first >> 16 else 0 : end]
        at += size
