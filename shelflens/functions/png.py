"""PNG decoder for the image store. Supports complete, non-interlaced 8-bit grayscale, RGB, palette and RGBA files.

Images of the same shape are decoded in batches so that per-pixel work is vectorized with NumPy.
"""

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# PNG color types and their bytes per pixel.
_GREY, _RGB, _PALETTE, _RGBA = 0, 2, 3, 6
_CHANNELS = {_GREY: 1, _RGB: 3, _PALETTE: 1, _RGBA: 4}
# PNG scanline filter types; 0 means no filter.
_SUB, _UP, _AVERAGE, _PAETH = 1, 2, 3, 4
# Images are buffered by shape. Flush thresholds: images buffered per shape, and total bytes across all shapes.
_STACK_PICTURES, _PENDING_BYTES = 256, 16 * 2**20


class _InflatedImage(NamedTuple):
    colour_type: int
    scanlines: np.ndarray
    palette: np.ndarray


def decode_pngs(
    contents: Iterable[bytes | None],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Decode PNG files, yielding batches of input positions and RGB pixels (batch, height, width, channel).

    Grayscale and palette images are expanded to RGB and alpha is dropped. Files that cannot be decoded are skipped.
    """
    pending, pending_bytes = defaultdict(dict), 0
    for position, content in enumerate(contents):
        try:
            image = _inflate(content or b"")
        except (ValueError, OverflowError, struct.error, zlib.error):
            continue
        batch_key = image.colour_type, image.scanlines.shape
        pending[batch_key][position] = image
        pending_bytes += image.scanlines.size
        if len(pending[batch_key]) == _STACK_PICTURES:
            pending_bytes -= _STACK_PICTURES * image.scanlines.size
            yield from _to_rgb({batch_key: pending.pop(batch_key)})
        elif pending_bytes > _PENDING_BYTES:
            yield from _to_rgb(pending)
            pending, pending_bytes = defaultdict(dict), 0
    yield from _to_rgb(pending)


def encode_png(pixels: np.ndarray) -> bytes:
    """Encode RGB `pixels` (height, width, channel) as a PNG file."""
    height, width, _ = pixels.shape
    scanlines = np.insert(
        np.diff(pixels.reshape(height, -1), axis=0, prepend=np.uint8(0)), 0, _UP, axis=1
    )
    header = struct.pack(">IIBBBBB", width, height, 8, _RGB, 0, 0, 0)
    chunks = [b"IHDR" + header, b"IDAT" + zlib.compress(scanlines.tobytes()), b"IEND"]
    return _SIGNATURE + b"".join(
        (len(chunk) - 4).to_bytes(4) + chunk + zlib.crc32(chunk).to_bytes(4)
        for chunk in chunks
    )


def _read_chunks(content: bytes) -> dict[bytes, bytes]:
    """Read chunks up to IEND, verifying their checksums, and return the concatenated data for each chunk type."""
    chunks, start = defaultdict(list), len(_SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, start)
        end = start + 8 + length
        if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
            content[start + 4 : end]
        ):
            raise ValueError("wrong chunk checksum")
        chunks[chunk_type].append(content[start + 8 : end])
        start = end + 4
    return {chunk_type: b"".join(parts) for chunk_type, parts in chunks.items()}


def _inflate(content: bytes) -> _InflatedImage:
    if not content.startswith(_SIGNATURE) or content[12:16] != b"IHDR":
        raise ValueError("not a PNG file")
    chunks = _read_chunks(content)
    width, height, bit_depth, colour_type, *methods = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    if (
        not width
        or not height
        or bit_depth != 8
        or colour_type not in _CHANNELS
        or any(methods)
    ):
        raise ValueError("unsupported kind of PNG")
    expected_size = height * (1 + width * _CHANNELS[colour_type])
    decompressor = zlib.decompressobj()
    data = decompressor.decompress(chunks.get(b"IDAT", b""), expected_size + 1)
    if len(data) != expected_size or not decompressor.eof:
        raise ValueError("pixel data does not fit the header")
    scanlines = np.frombuffer(data, np.uint8).reshape(height, -1)
    if scanlines[:, 0].max() > _PAETH:
        raise ValueError("unknown row filter")
    return _InflatedImage(
        colour_type,
        scanlines,
        np.frombuffer(chunks.get(b"PLTE", b""), np.uint8).reshape(-1, 3),
    )


def _to_rgb(
    batches: dict[tuple, dict[int, _InflatedImage]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for (colour_type, _), images in batches.items():
        samples = _unfilter(
            np.stack([image.scanlines for image in images.values()]),
            _CHANNELS[colour_type],
        )
        if colour_type == _GREY:
            yield np.array(list(images)), samples.repeat(3, axis=3)
        elif colour_type == _PALETTE:
            rgb_images = {
                position: image.palette[palette_indices]
                for (position, image), palette_indices in zip(
                    images.items(), samples[..., 0]
                )
                if palette_indices.max() < len(image.palette)
            }
            if rgb_images:
                yield np.array(list(rgb_images)), np.stack(list(rgb_images.values()))
        else:
            yield np.array(list(images)), samples[..., :3]


def _unfilter(scanlines: np.ndarray, channels: int) -> np.ndarray:
    """Reverse the scanline filters of same-shape images. Sub and Up reduce to cumulative sums along a row or column."""
    num_images, height, _ = scanlines.shape
    filters = scanlines[:, :, 0]
    samples = scanlines[:, :, 1:].reshape(num_images, height, -1, channels).copy()
    needs_diagonal_pass = filters.max(axis=1) >= _AVERAGE
    if needs_diagonal_pass.any():
        samples[needs_diagonal_pass] = _unfilter_by_diagonals(
            samples[needs_diagonal_pass], filters[needs_diagonal_pass]
        )
    is_sub, is_up = (
        (filters == filter_type) & ~needs_diagonal_pass[:, None]
        for filter_type in (_SUB, _UP)
    )
    samples[is_sub] = samples[is_sub].cumsum(axis=1, dtype=np.uint8)
    for row in np.flatnonzero(is_up[:, 1:].any(axis=0)) + 1:
        samples[is_up[:, row], row] += samples[is_up[:, row], row - 1]
    return samples


def _unfilter_by_diagonals(filtered: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Reverse any combination of scanline filters.

    Each pixel is predicted from its left, upper and upper-left neighbors, so all pixels on an
    anti-diagonal can be reconstructed for the whole batch in one vectorized step.
    """
    num_images, height, width, channels = filtered.shape
    padded = np.zeros((height + 1, width + 1, channels, num_images), np.int16)
    padded[1:, 1:] = filtered.transpose(1, 2, 3, 0)
    pixels = padded.reshape(-1, channels * num_images)
    filter_masks = np.array(
        [
            np.tile(filters.T == filter_type, channels)
            for filter_type in (_SUB, _UP, _AVERAGE, _PAETH)
        ],
        np.int16,
    )

    for diagonal in range(height + width - 1):
        top = max(0, diagonal - width + 1)
        bottom = min(height - 1, diagonal)
        first, last = diagonal + top * width, diagonal + bottom * width
        up_left, up, left, current = (
            pixels[first + offset : last + offset + 1 : width]
            for offset in (0, 1, width + 1, width + 2)
        )
        up_left = up_left.copy()
        up = up.copy()
        left = left.copy()
        is_sub, is_up, is_average, is_paeth = filter_masks[:, top : bottom + 1]
        predicted = (
            is_sub * left
            + is_up * up
            + is_average * ((left + up) >> 1)
            + is_paeth * _paeth(left, up, up_left)
        )
        current[:] = (predicted + current) & 0xFF
    return padded[1:, 1:].transpose(3, 0, 1, 2)


def _paeth(left: np.ndarray, up: np.ndarray, up_left: np.ndarray) -> np.ndarray:
    """Return the Paeth predictor: the neighbor closest to left + up - up_left."""
    dist_left = abs(up - up_left)
    dist_up = abs(left - up_left)
    dist_up_left = abs(left + up - 2 * up_left)
    closest_above = up_left + (dist_up <= dist_up_left) * (up - up_left)
    return closest_above + (dist_left <= np.minimum(dist_up, dist_up_left)) * (
        left - closest_above
    )
