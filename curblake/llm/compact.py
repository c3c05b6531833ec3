"""Serialize long lists of small integers or short strings into a single compressed value.

Shuffled as rows or arrays, words and their positions are several times larger than the source text.
"""

import numpy as np
import pyarrow as pa
import zstandard

_COMPRESSION_LEVEL = 1
_HEADER_BYTES = 4


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers, split into byte planes so that small values compress well."""
    dtype = np.min_scalar_type(numbers.max(initial=0)).newbyteorder("<")
    planes = numbers.astype(dtype).view(np.uint8).reshape(-1, dtype.itemsize).T
    return bytes([dtype.itemsize]) + zstandard.compress(
        planes.tobytes(), _COMPRESSION_LEVEL
    )


def unpack_numbers(packed: bytes) -> np.ndarray:
    width = packed[0]
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        width, -1
    )
    return np.frombuffer(planes.T.tobytes(), f"<u{width}").astype(np.int64)


def pack_strings(strings: pa.Array) -> bytes:
    """Compress a ``large_string`` or ``large_binary`` array, which must not contain nulls."""
    data, offsets = strings_to_buffers(strings)
    lengths = pack_numbers(np.diff(offsets))
    return (
        len(lengths).to_bytes(_HEADER_BYTES)
        + lengths
        + zstandard.compress(data, _COMPRESSION_LEVEL)
    )


def unpack_strings(packed: bytes, dtype: pa.DataType) -> pa.Array:
    data_start = _HEADER_BYTES + int.from_bytes(packed[:_HEADER_BYTES])
    offsets = sizes_to_offsets(unpack_numbers(packed[_HEADER_BYTES:data_start]))
    return strings_from_buffers(
        zstandard.decompress(packed[data_start:]), offsets, dtype
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert element sizes to cumulative offsets starting at 0."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def strings_from_buffers(
    data: bytes | np.ndarray, offsets: np.ndarray, dtype: pa.DataType
) -> pa.Array:
    """Build a zero-copy ``large_string`` or ``large_binary`` array from ``data`` and ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an array's data and offsets. The inverse of ``strings_from_buffers``."""
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
