"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are split into blocks of 128, and the last block is padded with its final value. The block layout is:

====================  ==========================================================================================
4 bytes               the block minimum, little-endian, which is subtracted from every value
1 byte each           the ``width`` in bits, the number of ``exceptions``, and the bytes per exception
``16 * width`` bytes  the low ``width`` bits of every value as bit planes: bit 0 of all 128, then bit 1, etc.
``exceptions`` times  the position of a value that needs more bits (1 byte), then its high bits, little-endian
====================  ==========================================================================================

Block byte offsets are stored separately to allow random access to any block.
"""

import math

import numpy as np

from tallyloom.llm.blocks import index_ranges, lengths_to_offsets

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)
_PLANE_BYTES = BLOCK_SIZE // 8


def encode(values: np.ndarray, percentile: float = 90) -> tuple[bytes, np.ndarray]:
    """Return the encoded blocks and their byte offsets.

    Each block uses the smallest bit width that fits ``percentile`` percent of its values.
    """
    if len(values) == 0:
        return b"", np.zeros(1, np.int64)
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    header = np.zeros(len(blocks), _HEADER_DTYPE)
    header["minimum"] = minimum = sorted_blocks[:, 0]
    header["width"] = width = _bit_length(
        sorted_blocks[:, max(math.ceil(percentile / 100 * BLOCK_SIZE) - 1, 0)] - minimum
    )
    header["exception_bytes"] = (
        _bit_length(sorted_blocks[:, -1] - minimum) - width + 7
    ) // 8 + 1
    residuals = blocks - minimum[:, None]
    block_indices, positions = np.nonzero(
        residuals > (2 ** width.astype(np.int64) - 1).astype("<u4")[:, None]
    )
    header["exceptions"] = np.bincount(block_indices, minlength=len(blocks))

    sizes = (
        _HEADER_DTYPE.itemsize
        + _PLANE_BYTES * width
        + header["exceptions"].astype(int) * header["exception_bytes"]
    )
    offsets = lengths_to_offsets(sizes)
    encoded = np.zeros(offsets[-1], np.uint8)
    _unaligned_view(encoded, _HEADER_DTYPE)[offsets[:-1]] = header
    for bit, has_bit, byte_offsets in _iter_bit_planes(header, offsets):
        if bit % 8 == 0:
            byte_plane = (residuals >> bit).astype(np.uint8)
        plane = np.packbits(byte_plane & (1 << bit % 8), bitorder="little").view(
            f"V{_PLANE_BYTES}"
        )
        _unaligned_view(encoded, plane.dtype)[byte_offsets] = plane[has_bit]
    exceptions = (
        residuals[block_indices, positions].astype("<i8") >> width[block_indices]
    ) << 8 | positions
    byte_offsets, is_stored = _exception_bytes(header, offsets)
    encoded[byte_offsets] = exceptions.view(np.uint8).reshape(-1, 8)[is_stored]
    return encoded.tobytes(), offsets


def decode(data: bytes, offsets: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Decode the values at positions ``[start, stop)``, reading only the blocks that contain them."""
    if start >= stop:
        return np.zeros(0, "<u4")
    encoded = np.frombuffer(data, np.uint8)
    offsets = offsets[start // BLOCK_SIZE : math.ceil(stop / BLOCK_SIZE) + 1]
    header = _unaligned_view(encoded, _HEADER_DTYPE)[offsets[:-1]]
    byte_planes = np.zeros(
        (math.ceil(header["width"].max() / 8), len(header), BLOCK_SIZE), np.uint8
    )
    for bit, has_bit, byte_offsets in _iter_bit_planes(header, offsets):
        plane = np.zeros(len(header), f"V{_PLANE_BYTES}")
        plane[has_bit] = _unaligned_view(encoded, plane.dtype)[byte_offsets]
        bits = np.unpackbits(plane.view(np.uint8), bitorder="little").reshape(
            -1, BLOCK_SIZE
        )
        byte_planes[bit // 8] |= bits * np.uint8(1 << bit % 8)
    blocks = np.repeat(header["minimum"], BLOCK_SIZE).reshape(-1, BLOCK_SIZE)
    for byte_index, byte_plane in enumerate(byte_planes):
        blocks += byte_plane.astype("<u4") << 8 * byte_index

    byte_offsets, is_stored = _exception_bytes(header, offsets)
    exception_buffer = np.zeros(is_stored.shape, np.uint8)
    exception_buffer[is_stored] = encoded[byte_offsets]
    exceptions = exception_buffer.ravel().view("<i8")
    block_indices = np.repeat(np.arange(len(header)), header["exceptions"])
    blocks[block_indices, exceptions & 255] += (
        exceptions >> 8 << header["width"][block_indices]
    ).astype("<u4")
    return blocks.ravel()[start % BLOCK_SIZE :][: stop - start]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(float))[1]


def _unaligned_view(encoded: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Return a view whose n-th element is the ``dtype`` value starting at byte offset n."""
    return np.ndarray(len(encoded) - dtype.itemsize + 1, dtype, encoded, strides=1)


def _iter_bit_planes(header: np.ndarray, offsets: np.ndarray):
    """Yield each bit index, a mask of the blocks that store that bit plane, and its byte offsets."""
    for bit in range(header["width"].max()):
        has_bit = header["width"] > bit
        yield bit, has_bit, offsets[:-1][
            has_bit
        ] + _HEADER_DTYPE.itemsize + _PLANE_BYTES * bit


def _exception_bytes(
    header: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of all exception bytes and a mask of which bytes of each 64-bit exception are stored."""
    sizes = header["exceptions"].astype(int) * header["exception_bytes"]
    is_stored = (
        np.arange(8)
        < np.repeat(header["exception_bytes"], header["exceptions"])[:, None]
    )
    return index_ranges(offsets[1:] - sizes, sizes), is_stored
