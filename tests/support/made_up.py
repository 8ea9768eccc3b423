"""Builders for small test inputs. All images, archives, corrupt data and requests are synthetic."""

import base64
import io
import struct
import warnings
import zipfile
import zlib
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelflens.schemas import SCHEMAS
from tests.support.plain import predict_byte

GREY = 0
RGB = 2
PALETTE = 3
GREY_ALPHA = 4
RGBA = 6
START_TIME = datetime(2025, 1, 6)
_PRODUCT_TYPES = ["Tee", " tee ", "BOOTS", "Boots", "Dress", "Écharpe", "", None]
_COLOURS = ["Black", "blue ", "Red", "  ", None]
_WORDS = [
    "tee",
    "boots",
    "dress",
    "black",
    "blue",
    "red",
    "kid",
    "s",
    "shoes",
    "a",
    "k",
]


def make_png_chunk(kind: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + kind
        + data
        + struct.pack(">I", zlib.crc32(kind + data))
    )


def png(
    samples: np.ndarray,
    colour_type: int = RGB,
    filters=range(5),
    palette=None,
    depth=8,
    interlace=0,
) -> bytes:
    """Encode `samples` (row, column, channel) as a PNG, cycling through `filters` by scanline."""
    height, width, channels = samples.shape
    prev_row, data = [0] * (width * channels), bytearray()
    for y, row in enumerate(samples.reshape(height, -1).tolist()):
        filter_type = filters[y % len(filters)]
        left, upper_left = [0] * channels + row, [0] * channels + prev_row
        data += bytes(
            [
                filter_type,
                *(
                    (x - predict_byte(filter_type, *neighbours)) % 256
                    for x, *neighbours in zip(row, left, prev_row, upper_left)
                ),
            ]
        )
        prev_row = row
    compressed = zlib.compress(data)
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            make_png_chunk(
                b"IHDR",
                struct.pack(
                    ">IIBBBBB", width, height, depth, colour_type, 0, 0, interlace
                ),
            ),
            (
                b""
                if palette is None
                else make_png_chunk(b"PLTE", bytes(np.ravel(palette).tolist()))
            ),
            make_png_chunk(b"IDAT", compressed[:7]),
            make_png_chunk(b"IDAT", compressed[7:]),
            make_png_chunk(b"IEND", b""),
        ]
    )


def make_noise_image(seed: int, height: int = 12, width: int = 11) -> bytes:
    """Build a random PNG, by default large enough to be routed as an image when base64-encoded."""
    return png(np.random.default_rng(seed).integers(0, 256, (height, width, 3)))


def make_archive(
    *members: tuple[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_shop_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all shop tables as Parquet, leaving those not in `tables` empty."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_catalog_row(
    row_no: int,
    product_id: int | None,
    image: str | None,
    title="Black Tee",
    kind="Tee",
    colour="Black",
):
    return (
        row_no,
        product_id,
        "Women",
        "Clothing",
        "Tops",
        kind,
        colour,
        "Everyday",
        title,
        image,
        None,
    )


def encoder_weights() -> list[tuple]:
    """Generate random weights for a few words and about 90% of the pixel features."""
    rng = np.random.default_rng(1)
    pixel_features = [
        "p:" + "".join(map(str, digits))
        for digits in np.ndindex(8, 8, 4, 4, 4)
        if rng.random() < 0.9
    ]
    features = (
        pixel_features
        + [f"w:{word}" for word in _WORDS]
        + ["w:", "w:Tee", "p:99999", "p:00000\n", "other"]
    )
    return [(feature, rng.integers(-127, 128, 64).tolist()) for feature in features]


def lone_product_shop() -> dict[str, list[tuple]]:
    """Build a single-product dataset, with fewer images and products than any search's top-k."""
    vector = np.random.default_rng(2).normal(size=128).tolist()
    return {
        "product_catalog": [make_catalog_row(1, 5, "5.jpg")],
        "product_status": [(1, 5, 1, 2, 3, "in stock", 0, START_TIME)],
        "image_files": [
            ("all_images/5.jpg", datetime(2025, 7, 1), make_noise_image(5))
        ],
        "search_requests": [(1, START_TIME, "black tee"), (2, START_TIME, None)],
        "encoder_weights": encoder_weights(),
        "image_vectors": [("all_images/5.jpg", vector)],
        "query_vectors": [(1, None, vector[::-1])],
    }


def awkward_shop() -> dict[str, list[tuple]]:
    """Build a skewed edge-case dataset where one hot key or duplicate group holds about a third of each table."""
    rng = np.random.default_rng(3)
    return {
        "product_catalog": _make_edge_case_catalog(rng),
        "product_status": _make_edge_case_status(rng),
        "image_files": _make_edge_case_files(rng),
        "image_archives": _make_edge_case_archives(),
        "search_requests": _make_edge_case_requests(rng),
        "encoder_weights": encoder_weights(),
        **_make_edge_case_vectors(rng),
    }


def _random_choice(rng: np.random.Generator, values: list):
    return values[rng.integers(len(values))]


def _random_timestamp(rng: np.random.Generator) -> datetime:
    """Return a coarse-grained random timestamp so that ties are common."""
    return START_TIME + timedelta(
        days=7 * int(rng.integers(30)), minutes=_random_choice(rng, [0, 20, 60])
    )


_EDGE_CASE_FILENAMES = [
    "_61.jpg",
    "62 (1).jpg",
    "[63]%20é:x.jpg",
    "064.back.jpg",
    "9" * 19 + ".jpg",
    "😀.jpg",
    "～.jpg",
]
_EXCLUDED_FILENAMES = [
    "65.JPG",
    ".66.jpg",
    "sub/67.jpg",
    "68.jpg.bak",
    "69.jpg/inner.jpg",
]


def _make_edge_case_catalog(rng: np.random.Generator) -> list[tuple]:
    edge_case_images = [
        None,
        "",
        " 7.jpg ",
        'a,"b"\\\t.jpg',
        "two\r\nlines\r.jpg\n",
        "%NULL",
        "%0A",
        "nul\0.jpg",
    ]
    edge_case_images += ['""', "#", "80"]
    product_images = [(product_id, f"{product_id}.jpg") for product_id in range(1, 61)]
    product_images += list(
        enumerate(
            _EDGE_CASE_FILENAMES + _EXCLUDED_FILENAMES + edge_case_images, start=61
        )
    )
    product_images += [
        (None, "3.jpg"),
        (None, None),
        (4, "4.jpg"),
        (5, "6.jpg"),
        (8, None),
        (-10, "9.jpg"),
        (2, "2.jpg"),
    ]
    product_images += [(product_id, "1.jpg") for product_id in range(100, 145)]
    titles = [None, "", '12" \\ \n "Kid\'s" Ünïcode K', "black " * 400, "TEE tee Tee"]
    rows = []
    for index, (product_id, image) in enumerate(product_images):
        title = (
            _random_choice(rng, titles)
            if rng.random() < 0.2
            else " ".join(rng.choice(_WORDS, 3))
        )
        row = make_catalog_row(
            3 * index - 5,
            product_id,
            image,
            title,
            _random_choice(rng, _PRODUCT_TYPES),
            _random_choice(rng, _COLOURS),
        )
        rows.append(
            (
                *row[:3],
                _random_choice(rng, ["Clothing", " CLOTHING", "Footwear", "", None]),
                *row[4:],
            )
        )
    return [rows[index] for index in rng.permutation(len(rows))]


def _make_edge_case_status(rng: np.random.Generator) -> list[tuple]:
    rows = []
    for report_no in rng.permutation(450) - 20:
        product_id = (
            2
            if rng.random() < 1 / 3
            else _random_choice(rng, [None, 999, 64, 100, 101, *range(1, 50)])
        )
        week_no = _random_choice(rng, [None, 0, 1, 2, 3, 4])
        units_sold = _random_choice(rng, [None, -3, 0, 5, 8, 2**31 - 1])
        status = _random_choice(rng, ["in stock", ' "Sold"\nout', "", None])
        oos = _random_choice(rng, [0, 0, 0, 1, 1, -1, None])
        rows.append(
            (
                int(report_no),
                product_id,
                week_no,
                units_sold,
                _random_choice(rng, [None, 0, 7]),
                status,
                oos,
                _random_timestamp(rng),
            )
        )
    rows += [
        (900, 50, 1, 1, 1, "late", 0, datetime(2025, 6, 30)),
        (901, 51, None, None, None, None, None, START_TIME),
    ]
    return rows + rows[:25] + rows[:1] * 30


def _make_edge_case_files(rng: np.random.Generator) -> list[tuple]:
    grey = rng.integers(0, 256, (9, 40, 1))
    content_by_name = {
        f"{product_id}.jpg": make_noise_image(1 if product_id % 3 == 0 else product_id)
        for product_id in range(1, 59)
    }
    content_by_name |= {
        name: make_noise_image(seed)
        for seed, name in enumerate(
            _EDGE_CASE_FILENAMES + _EXCLUDED_FILENAMES, start=50
        )
    }
    content_by_name |= {
        "10.jpg": b"",
        "11.jpg": make_noise_image(11)[:-5],
        "13.jpg": b"<html>not found</html>",
        "14.jpg": png(grey, GREY),
        "16.jpg": png(grey, PALETTE, palette=np.arange(256).repeat(3)),
        "17.jpg": png(np.dstack([grey, grey, grey, 255 - grey]), RGBA),
        "19.jpg": make_noise_image(19, 1, 1),
    }
    content_by_path = {
        f"all_images/{name}": content for name, content in content_by_name.items()
    }
    content_by_path |= {
        "uploads/2.jpg": make_noise_image(2),
        "all_images2/1.jpg": b"x",
        "notes.txt": b"y",
    }
    return [
        (path, _random_timestamp(rng), content)
        for path, content in content_by_path.items()
    ]


def _make_edge_case_archives() -> list[tuple]:
    uncompressed_zip = make_archive(
        ("all_images/1.jpg", b"sound"),
        ("all_images/2.jpg", b"payload"),
        compression=zipfile.ZIP_STORED,
    )
    unsafe_names = [
        "../up.jpg",
        "/root.jpg",
        "all_images//2.jpg",
        "all_images/./2.jpg",
        "a/..",
    ]
    unsafe_members = [(name, b"unsafe") for name in unsafe_names]
    deliveries = {
        "b.zip": (
            1,
            make_archive(
                ("all_images/", b""),
                ("all_images/4.jpg", make_noise_image(104)),
                *unsafe_members,
            ),
        ),
        "a.zip": (
            1,
            make_archive(
                ("all_images/4.jpg", b"older"),
                ("all_images/59.jpg", make_noise_image(59)),
            ),
        ),
        "z.zip": (
            0,
            make_archive(
                ("all_images/59.jpg", b"oldest"),
                ("all_images/7.jpg", make_noise_image(7)),
            ),
        ),
        "twice.zip": (
            2,
            make_archive(
                *[("all_images/10.jpg", b"first")] * 8,
                ("all_images/10.jpg", make_noise_image(10)),
            ),
        ),
        "spoil.zip": (
            3,
            make_archive(
                ("all_images/5.jpg", b""),
                ("all_images/13.jpg", b"x"),
                ("Café/ü 1.txt", b"note"),
            ),
        ),
        "cut.zip": (4, uncompressed_zip[:-9]),
        "damaged.zip": (4, uncompressed_zip.replace(b"payload", b"PAYLOAD")),
        "nothing.zip": (4, b""),
        "empty.zip": (4, make_archive()),
    }
    return [
        (path, START_TIME + timedelta(days=day), content)
        for path, (day, content) in deliveries.items()
    ]


def _make_edge_case_requests(rng: np.random.Generator) -> list[tuple]:
    image_b64 = base64.b64encode(make_noise_image(2)).decode()
    texts = [
        None,
        "",
        "  ",
        "Kid's shoes",
        "SHOES s kid",
        "Kid",
        "a" * 512,
        "a" * 513,
        "a" * 516,
        "😀" * 512,
        "%" * 513,
    ]
    texts += [
        image_b64,
        base64.encodebytes(make_noise_image(1)).decode(),
        "data:image/png;base64," + image_b64,
        image_b64[:-1],
    ]
    texts += [
        image_b64[:600],
        image_b64[:600] + "A===",
        image_b64[:600] + "AA==",
        "AA==" + image_b64,
        image_b64 + "é\n",
    ]
    texts += [
        base64.b64encode(make_noise_image(seed)).decode() for seed in range(70, 75)
    ]
    texts += [" ".join(rng.choice(_WORDS, 2)) for _ in range(25)] + ["black tee"] * 25
    rows = [
        (request_id, _random_timestamp(rng), text)
        for request_id, text in enumerate(texts)
    ]
    return rows + rows[:14]


def _make_edge_case_vectors(rng: np.random.Generator) -> dict[str, list[tuple]]:
    centroids = rng.normal(size=(5, 128))
    vectors = {
        f"{product_id}.jpg": centroids[product_id % 5] + 0.6 * rng.normal(size=128)
        for product_id in range(1, 59)
    }
    # Build a chain of similar vectors with dissimilar endpoints and shuffled product IDs.
    for step, product_id in enumerate(rng.permutation(np.arange(30, 45))):
        vectors[f"{product_id}.jpg"] = (
            np.cos(0.2 * step) * centroids[0] + np.sin(0.2 * step) * centroids[1]
        )
    base_vector = vectors["1.jpg"]
    vectors |= {f"2.view{i}.jpg": base_vector for i in range(25)}
    vectors |= {
        f"copy {i}.jpg": base_vector + 0.05 * (i % 2) * rng.normal(size=128)
        for i in range(25)
    }
    vectors |= {name: base_vector * 4 for name in _EDGE_CASE_FILENAMES} | {
        "3.jpg": -base_vector,
        "20.jpg": 1e30 * centroids[2],
    }
    vectors |= {
        "21.jpg": 1e-35 * centroids[2],
        "22.jpg": np.zeros(128),
        "23.jpg": -np.zeros(128),
    }

    prefix = base_vector[:127].tolist()
    invalid_vectors = [
        None,
        [],
        prefix,
        prefix + [1.0, 1.0],
        prefix + [None],
        prefix + [np.nan],
        prefix + [np.inf],
        [-np.inf] + prefix,
    ]
    embeddings = {name: vector.tolist() for name, vector in vectors.items()}
    embeddings |= {
        f"{product_id}.jpg": vector
        for product_id, vector in enumerate(invalid_vectors, start=10)
    }
    corpus = [(f"all_images/{name}", vector) for name, vector in embeddings.items()]

    queries = [
        (centroids[i % 5] + 0.4 * rng.normal(size=128)).tolist() for i in range(20)
    ]
    queries += (
        [base_vector.tolist()] * 16
        + [[0.0] * 128, (-centroids[3]).tolist(), embeddings["35.jpg"]]
        + invalid_vectors
    )
    k_values = [None, None, 1, 5, 100, 0, -1]
    return {
        "image_vectors": corpus + corpus[:15] + corpus[1:2] * 20,
        "query_vectors": [
            (query_id, _random_choice(rng, k_values), vector)
            for query_id, vector in enumerate(queries)
        ],
    }
