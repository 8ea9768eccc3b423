"""Row-by-row reference implementation for computing expected results without Spark or shelflens."""

import base64
import hashlib
import io
import re
import zipfile
import zlib
from collections import Counter, defaultdict
from functools import cache, cached_property
from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

TABLES = [
    "product_catalog",
    "product_status",
    "image_files",
    "image_archives",
    "search_requests",
    "encoder_weights",
    "image_vectors",
    "query_vectors",
]


def predict_byte(filter_type: int, left: int, up: int, upper_left: int) -> int:
    if filter_type == 4:
        return min(
            (left, up, upper_left),
            key=lambda neighbour: abs(left + up - upper_left - neighbour),
        )
    return {1: left, 2: up, 3: (left + up) // 2}.get(filter_type, 0)


@cache
def pixels_of(content: bytes) -> np.ndarray | None:
    """Decode a PNG byte by byte, or return None if its signature or trailing IEND chunk is missing."""
    if not (content.startswith(b"\x89PNG") and content.endswith(b"IEND\xaeB`\x82")):
        return None
    chunks = defaultdict(bytes)
    remaining = content[8:]
    while remaining:
        length = int.from_bytes(remaining[:4])
        chunks[remaining[4:8]] += remaining[8 : 8 + length]
        remaining = remaining[12 + length :]
    width = int.from_bytes(chunks[b"IHDR"][:4])
    colour_type = chunks[b"IHDR"][9]
    channels = {0: 1, 2: 3, 3: 1, 6: 4}[colour_type]
    data = io.BytesIO(zlib.decompress(chunks[b"IDAT"]))
    rows = [[0] * channels * (width + 1)]
    while scanline := data.read(1 + width * channels):
        row = [0] * channels
        for i, filtered_byte in enumerate(scanline[1:]):
            row.append(
                (
                    filtered_byte
                    + predict_byte(
                        scanline[0], row[i], rows[-1][i + channels], rows[-1][i]
                    )
                )
                % 256
            )
        rows.append(row)
    samples = np.array(rows, np.uint8).reshape(-1, width + 1, channels)[1:, 1:]
    if colour_type == 3:
        return np.array(list(chunks[b"PLTE"]), np.uint8).reshape(-1, 3)[samples[..., 0]]
    return samples[..., [0, 0, 0] if colour_type == 0 else [0, 1, 2]]


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def b64(content: bytes) -> str:
    return base64.b64encode(content).decode()


def get_filename(path: str) -> str:
    return path.rpartition("/")[2]


def parse_product_id(path: str) -> int | None:
    stem = get_filename(path).partition(".")[0]
    return int(stem) if re.fullmatch("[0-9]{1,18}", stem) else None


def is_corpus_image(path: str) -> bool:
    folder, _, name = path.rpartition("/")
    return folder == "all_images" and name.endswith(".jpg") and not name.startswith(".")


def normalize_text(value: str | None) -> str | None:
    return (value or "").strip(" ").encode().lower().decode() or None


def tokenize(text: str) -> list[str]:
    return [word.lower() for word in re.findall("[A-Za-z]+", text)]


def route(text: str | None) -> SimpleNamespace:
    if text is None:
        return SimpleNamespace(route=None, error="no_text", picture=None)
    if len(text) <= 512:
        return SimpleNamespace(route="text", error=None, picture=None)
    encoded = re.sub("[^A-Za-z0-9+/=]", "", text)
    if len(encoded) % 4 or "=" in encoded.removesuffix("=").removesuffix("="):
        return SimpleNamespace(route="image", error="bad_base64", picture=None)
    image = base64.b64decode(encoded)
    return SimpleNamespace(
        route="image",
        error="bad_image" if pixels_of(image) is None else None,
        picture=image,
    )


def read_archive_members(content: bytes) -> list[tuple[str, str, bytes]] | None:
    """Return (name, type, content) for each member, or None if the archive is corrupt."""

    def classify_member(name: str) -> str:
        return (
            "directory"
            if name.endswith("/")
            else "unsafe" if {"", ".", ".."} & set(name.split("/")) else "file"
        )

    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return [
            (entry.filename, classify_member(entry.filename), archive.read(entry))
            for entry in archive.infolist()
        ]
    except (zipfile.BadZipFile, zlib.error):
        return None


def l2_normalize(vector) -> np.ndarray:
    vector = np.asarray(vector, np.float64)
    return vector / (np.linalg.norm(vector) or 1)


def score(left, right) -> float:
    return round(float(l2_normalize(left) @ l2_normalize(right)), 6)


class Space:
    """Exact nearest-neighbour index that scores and sorts all named vectors for each query."""

    def __init__(self, vectors: dict):
        self.vectors = vectors
        self.names = sorted(vectors)
        self._units = np.array([l2_normalize(vectors[name]) for name in self.names])

    def ranking(self, query, k: int | None = None, without=None) -> list[tuple]:
        """Return (rank, name, score) for the top `k` matches, excluding the name given in `without`."""
        scores = (
            np.round(self._units @ l2_normalize(query), 6)
            if self.names
            else np.empty(0)
        )
        sorted_indices = np.argsort(-scores, kind="stable")[
            : None if k is None else k + 1
        ].tolist()
        top_indices = [
            index for index in sorted_indices if self.names[index] != without
        ][:k]
        return [
            (rank, self.names[index], float(scores[index]))
            for rank, index in enumerate(top_indices, start=1)
        ]


class PlainShop:
    def __init__(self, folder: str):
        self.folder = folder

    def arrow(self, table: str) -> pa.Table:
        return pq.read_table(f"{self.folder}/{table}.parquet")

    def rows(self, table: str) -> list[SimpleNamespace]:
        return [SimpleNamespace(**row) for row in self.arrow(table).to_pylist()]

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as conn:
            for table in TABLES:
                conn.read_parquet(f"{self.folder}/{table}.parquet").create_view(table)
            return pa.table(conn.sql(query))

    @cached_property
    def catalog(self) -> list[SimpleNamespace]:
        return sorted(self.rows("product_catalog"), key=lambda row: row.row_no)

    @cached_property
    def current(self) -> dict[int, SimpleNamespace]:
        return {
            row.product_id: row for row in self.catalog if row.product_id is not None
        }

    @cached_property
    def reports(self) -> dict[int, list[SimpleNamespace]]:
        reports_by_product = defaultdict(list)
        for row in sorted(self.rows("product_status"), key=lambda row: row.report_no):
            reports_by_product[row.product_id].append(row)
        return {
            product_id: rows
            for product_id, rows in reports_by_product.items()
            if product_id is not None
        }

    @cached_property
    def files(self) -> dict[str, bytes]:
        return {row.path: row.content for row in self.rows("image_files")}

    @cached_property
    def deliveries(self) -> dict[str, list[tuple[str, bytes]]]:
        """Map each delivered file name to its (archive path, content) versions in extraction order."""
        versions = defaultdict(list)
        for row in sorted(
            self.rows("image_archives"),
            key=lambda row: (row.delivered_at, row.archive_path),
        ):
            for name, member_type, content in read_archive_members(row.content) or []:
                if member_type == "file":
                    versions[name].append((row.archive_path, content))
        return dict(versions)

    @cached_property
    def unpacked_files(self) -> dict[str, bytes]:
        return self.files | {
            name: versions[-1][1] for name, versions in self.deliveries.items()
        }

    @cached_property
    def weights(self) -> dict[str, np.ndarray]:
        return {
            row.feature: np.array(row.weights) for row in self.rows("encoder_weights")
        }

    @cache
    def encode(self, text_or_image: str | bytes) -> list[float]:
        if isinstance(text_or_image, str):
            features = [f"w:{word}" for word in tokenize(text_or_image)]
        else:
            rows = pixels_of(text_or_image).tolist()
            features = [
                f"p:{8 * y // len(rows)}{8 * x // len(row)}{red // 64}{green // 64}{blue // 64}"
                for y, row in enumerate(rows)
                for x, (red, green, blue) in enumerate(row)
            ]
        terms = (
            count * self.weights.get(feature, 0)
            for feature, count in Counter(features).items()
        )
        return sum(terms, np.zeros(64)).tolist()

    def indexable(self, files: dict[str, bytes]) -> dict[str, bytes]:
        catalog_paths = {
            f"all_images/{row.image}" for row in self.catalog if row.image is not None
        }
        return {
            path: content
            for path, content in files.items()
            if is_corpus_image(path) and path in catalog_paths
        }

    def corpus_of(self, files: dict[str, bytes]) -> Space:
        images = self.indexable(files).items()
        return Space(
            {
                path: self.encode(content)
                for path, content in images
                if pixels_of(content) is not None
            }
        )

    @cached_property
    def corpus(self) -> Space:
        return self.corpus_of(self.files)

    @cached_property
    def unreadable(self) -> list[str]:
        return [
            path
            for path in self.indexable(self.files)
            if path not in self.corpus.vectors
        ]

    @cached_property
    def requests(self) -> list[SimpleNamespace]:
        requests_by_id = {row.request_id: row for row in self.rows("search_requests")}
        return [
            SimpleNamespace(**vars(row), **vars(route(row.text)))
            for row in requests_by_id.values()
        ]

    @cached_property
    def valid_requests(self) -> list[SimpleNamespace]:
        valid_rows = (row for row in self.requests if row.error is None)
        return [
            SimpleNamespace(**vars(row), vector=self.encode(row.picture or row.text))
            for row in valid_rows
        ]

    def _usable(self, table: str, key_col: str) -> dict:
        rows = (
            row
            for row in self.arrow(table).to_pylist()
            if len(row["embedding"] or []) == 128
        )
        vectors = {row[key_col]: np.array(row["embedding"], np.float64) for row in rows}
        return {
            key: vector for key, vector in vectors.items() if np.isfinite(vector).all()
        }

    @cached_property
    def saved(self) -> Space:
        return Space(self._usable("image_vectors", "path"))

    @cached_property
    def queries(self) -> dict[int, np.ndarray]:
        return self._usable("query_vectors", "query_id")

    @cached_property
    def product_vectors(self) -> dict[int, np.ndarray]:
        paths = {
            product_id: f"all_images/{row.image}"
            for product_id, row in self.current.items()
            if row.image is not None
        }
        return {
            product_id: self.saved.vectors[path]
            for product_id, path in paths.items()
            if path in self.saved.vectors
        }

    def record(self, row: SimpleNamespace | None) -> dict | None:
        """Build the client-facing record for a catalog row. Return None if the row is missing or has no reports."""
        if row is None or row.product_id not in self.reports:
            return None
        reports = self.reports[row.product_id]
        field_names = (
            "Gender Category SubCategory ProductType Color Usage ProductTitle".split()
        )
        return {
            "Information": dict(zip(field_names, list(vars(row).values())[2:9])),
            "Image": row.image,
            "Week": [report.week_no for report in reports],
            "units_sold": [report.units_sold for report in reports],
            "units_onhand": [report.units_onhand for report in reports],
            "status": [report.status for report in reports],
            "OOS": [report.oos for report in reports],
        }

    def responses(self, records: slice = slice(None)) -> list[tuple]:
        """Return the expected (request_id, error, parsed response) for each request."""
        rows = [
            (request.request_id, request.error, None)
            for request in self.requests
            if request.error
        ]
        for request in self.valid_requests:
            paths = [path for _, path, _ in self.corpus.ranking(request.vector, 3)]
            response = {
                "images": [get_filename(path) for path in paths],
                "bs64_images": [b64(self.files[path]) for path in paths],
                "info": [
                    self.record(self.current.get(parse_product_id(path)))
                    for path in paths[records]
                ],
            }
            rows.append((request.request_id, None, response))
        return rows
