"""Baseline JPEG encoder for batches of same-shape RGB images."""

import struct

import numpy as np

# Example quantization tables from the JPEG standard (ITU-T T.81, Annex K), corresponding to quality 50.
_LUMA_QUANT_TABLE = [
    [16, 11, 10, 16, 24, 40, 51, 61],
    [12, 12, 14, 19, 26, 58, 60, 55],
    [14, 13, 16, 24, 40, 57, 69, 56],
    [14, 17, 22, 29, 51, 87, 80, 62],
    [18, 22, 37, 56, 68, 109, 103, 77],
    [24, 35, 55, 64, 81, 104, 113, 92],
    [49, 64, 78, 87, 103, 121, 120, 101],
    [72, 92, 95, 98, 112, 100, 103, 99],
]
_CHROMA_QUANT_TABLE = np.pad(
    [[17, 18, 24, 47], [18, 21, 26, 66], [24, 26, 56, 99], [47, 66, 99, 99]],
    (0, 4),
    constant_values=99,
)
# JFIF conversion matrix from RGB to YCbCr.
_TO_YCBCR = np.array(
    [[0.299, 0.587, 0.114], [-0.168736, -0.331264, 0.5], [0.5, -0.418688, -0.081312]]
)

_DCT = np.cos(np.outer(np.arange(8), np.arange(8) + 0.5) * np.pi / 8) / np.sqrt(
    [[8]] + [[4]] * 7
)
_ROW, _COLUMN = np.divmod(np.arange(64), 8)
_ZIGZAG = np.lexsort((np.where((_ROW + _COLUMN) % 2, _ROW, _COLUMN), _ROW + _COLUMN))
_BLOCK_DCT = np.kron(_DCT, _DCT)[_ZIGZAG]
_END_OF_BLOCK, _SIXTEEN_ZEROS = 0x00, 0xF0
_MAX_DIMENSION = 2**16 - 1


class _HuffmanTable:
    """Canonical Huffman table built from `symbols`, most frequent first, and the number of codes of each length."""

    def __init__(self, symbols: list[int], codes_per_length: dict[int, int]):
        counts = [codes_per_length.get(length, 0) for length in range(1, 17)]
        lengths = np.repeat(np.arange(1, 17), counts)
        code_spans = 2 ** (16 - lengths)
        self.definition = bytes(counts + symbols)
        self.length, self.code = np.zeros((2, 256), np.int64)
        self.length[symbols], self.code[symbols] = (
            lengths,
            (code_spans.cumsum() - code_spans) // code_spans,
        )


# An AC symbol encodes a zero run length and the next value's bit size; short runs and small values are more frequent.
_RUNS_AND_SIZES = sorted(
    ((run, size) for run in range(16) for size in range(1, 11)),
    key=lambda s: (s[0] + 1) * s[1],
)
_AC = _HuffmanTable(
    [_END_OF_BLOCK]
    + [16 * run + size for run, size in _RUNS_AND_SIZES]
    + [_SIXTEEN_ZEROS],
    {3: 4, 4: 3, 5: 4, 6: 5, 7: 6, 8: 8, 10: 20, 16: 112},
)
_DC = _HuffmanTable(list(range(12)), {2: 1, 3: 5, 4: 1, 7: 5})


def encode_jpegs(pixels: np.ndarray, quality: int) -> list[bytes | None]:
    """Encode each image in `pixels` (batch, height, width, channel) as a three-channel JPEG.

    Returns None for each image if the height or width exceeds the format's limit.
    """
    num_images, height, width, _ = pixels.shape
    if max(height, width) > _MAX_DIMENSION:
        return [None] * num_images
    scale_percent = 5000 // quality if quality < 50 else 200 - 2 * quality
    quant_tables = np.array(
        [_LUMA_QUANT_TABLE, _CHROMA_QUANT_TABLE, _CHROMA_QUANT_TABLE]
    ).reshape(3, 64)[:, _ZIGZAG]
    quant_tables = np.clip((quant_tables * scale_percent + 50) // 100, 1, 255)

    padded = np.pad(
        pixels, ((0, 0), (0, -height % 8), (0, -width % 8), (0, 0)), mode="edge"
    )
    ycbcr = padded.reshape(-1, 3) @ _TO_YCBCR.T - [128, 0, 0]
    blocks = ycbcr.reshape(num_images, padded.shape[1] // 8, 8, -1, 8, 3).transpose(
        0, 1, 3, 5, 2, 4
    )
    coeffs = np.rint(
        (blocks.reshape(-1, 64) @ _BLOCK_DCT.T).reshape(num_images, -1, 3, 64)
        / quant_tables
    ).astype(np.int64)
    coeffs[..., 0] = np.diff(coeffs[..., 0], axis=1, prepend=0)

    header = _build_header(width, height, quant_tables)
    return [
        header + scan + b"\xff\xd9"
        for scan in _encode_scans(coeffs.reshape(num_images, -1, 64))
    ]


def _encode_scans(coeffs: np.ndarray) -> list[bytes]:
    """Entropy-code quantized DCT coefficients (batch, block, frequency) into one scan per image."""
    coeff_idx = np.arange(64)
    is_dc_or_nonzero = (coeffs != 0) | (coeff_idx == 0)
    last_nonzero_idx = np.maximum.accumulate(is_dc_or_nonzero * coeff_idx, axis=2)
    block_end = last_nonzero_idx[..., -1:]
    zero_run = (coeff_idx - 1 - np.roll(last_nonzero_idx, 1, axis=2)) % 16
    emit_mask = (
        is_dc_or_nonzero
        | ((zero_run == 15) & (coeff_idx < block_end))
        | (coeff_idx == block_end + 1)
    )

    image_idx, _, frequency = np.nonzero(emit_mask)
    value = coeffs[emit_mask]
    size = np.frexp(value)[1].astype(np.int64)
    symbol = 16 * zero_run[emit_mask] + size
    code = np.where(frequency == 0, _DC.code[size], _AC.code[symbol])
    length = np.where(frequency == 0, _DC.length[size], _AC.length[symbol]) + size
    codeword = (code << size) | np.where(value < 0, value + (1 << size) - 1, value)

    bits = np.unpackbits(codeword.astype(">u4").view(np.uint8)).reshape(-1, 32)[
        np.arange(32) >= 32 - length[:, None]
    ]
    scan_ends = np.bincount(image_idx, length).astype(np.int64).cumsum()
    padded_scans = (
        np.append(scan, np.ones(-len(scan) % 8, np.uint8))
        for scan in np.split(bits, scan_ends[:-1])
    )
    return [
        np.packbits(scan).tobytes().replace(b"\xff", b"\xff\x00")
        for scan in padded_scans
    ]


def _build_header(width: int, height: int, quant_tables: np.ndarray) -> bytes:
    # Segments keyed by marker: JFIF tag, quantization tables, start of frame, Huffman tables, start of scan.
    segments = {
        0xE0: b"JFIF\0" + struct.pack(">BBBHHBB", 1, 1, 0, 1, 1, 0, 0),
        0xDB: bytes([0, *quant_tables[0], 1, *quant_tables[1]]),
        0xC0: struct.pack(">BHHB", 8, height, width, 3)
        + bytes([1, 0x11, 0, 2, 0x11, 1, 3, 0x11, 1]),
        0xC4: b"\x00" + _DC.definition + b"\x10" + _AC.definition,
        0xDA: bytes([3, 1, 0, 2, 0, 3, 0, 0, 63, 0]),
    }
    return b"\xff\xd8" + b"".join(
        struct.pack(">BBH", 0xFF, marker, len(data) + 2) + data
        for marker, data in segments.items()
    )
