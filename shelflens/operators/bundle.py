"""The search bundle: a self-contained directory with the encoder, corpus and product lookup needed for scoring."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from shelflens.encoders import Encoder, EncoderChoice, choose_encoder
from shelflens.operators.approximate import CellIndex, SavedCellIndex
from shelflens.operators.catalog import build_paged_records
from shelflens.operators.corpus import (
    load_catalog_images,
    corpus_entries,
    build_corpus_vectors,
    require_aligned,
)
from shelflens.operators.nearest import DEFAULT_K
from shelflens.operators.requests import distinct_encoded
from shelflens.operators.responses import search_distinct_queries, responses
from shelflens.sources.saved import SavedTable, ScreenedTable
from shelflens.sources.staging import (
    Staged,
    run_concurrently,
    repartition_small_scan,
    stage,
)
from shelflens.sources.storage import get_current_release, new_release, read_manifest
from shelflens.sources.tables import ShopData

_ARTIFACTS = ["encoder", "corpus", "products", "example_request"]


@dataclass(frozen=True)
class SearchBundle:
    encoder: Encoder
    corpus: DataFrame
    products: DataFrame
    example_request: DataFrame
    index: SavedCellIndex | None = None

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return read_manifest(spark, path) is not None

    @staticmethod
    def publish(
        shop: ShopData,
        encoder: Encoder,
        path: str,
        indexed: bool = False,
        jpeg_quality: int | None = None,
    ) -> None:
        """Write a new release under `path`, including an approximate search index if `indexed` is set.

        The manifest is written last. Until then, scorers load the previous release, if there is one.
        """
        spark = shop.spark

        def write_corpus(release_dir: str) -> None:
            entries = corpus_entries(
                load_catalog_images(shop.files, shop.catalog), encoder, jpeg_quality
            )
            table = ScreenedTable(spark, f"{release_dir}/corpus").replace(entries)
            corpus = table.accepted()
            run_concurrently(
                spark,
                lambda: require_aligned(table.read()),
                lambda: SavedTable(spark, f"{release_dir}/example_request").replace(
                    _build_example_request(corpus)
                ),
            )
            if indexed:
                SavedCellIndex(spark, f"{release_dir}/index").build(corpus)

        with new_release(
            spark, path, artifacts=[*_ARTIFACTS, "index"] if indexed else _ARTIFACTS
        ) as release_dir:
            run_concurrently(
                spark,
                lambda: write_corpus(release_dir),
                lambda: SavedTable(spark, f"{release_dir}/products").replace(
                    build_paged_records(shop.catalog, shop.status)
                ),
                lambda: encoder.save(spark, f"{release_dir}/encoder"),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest complete release. No source tables are needed."""
        release_dir = get_current_release(spark, path)
        index = SavedCellIndex(spark, f"{release_dir}/index")
        return cls(
            Encoder.load(spark, f"{release_dir}/encoder"),
            ScreenedTable(spark, f"{release_dir}/corpus").accepted(),
            SavedTable(spark, f"{release_dir}/products").read(),
            SavedTable(spark, f"{release_dir}/example_request").read(),
            index if index.exists() else None,
        )

    @property
    def vectors(self) -> DataFrame:
        """The corpus pruned to path and embedding, so that searches don't read image data."""
        return repartition_small_scan(self.corpus.select("path", "embedding"))

    def cell_index(self) -> CellIndex:
        """Load the bundle's index, or build a temporary one if it has none."""
        return self.index.load() if self.index else CellIndex.build(self.vectors)

    def score(
        self,
        requests: DataFrame,
        k: int = DEFAULT_K,
        info: str = "all",
        strict: bool = False,
        recall: float | None = None,
    ) -> DataFrame:
        """Return request_id, error and a JSON response for each distinct (request_id, text) request.

        Uses approximate search if `recall` is set.
        """
        return self.respond(self.encode(requests), k, info, strict, recall)

    def encode(self, requests: DataFrame) -> Staged:
        """Deduplicate and encode the requests, returning an embedding or an error for each."""
        return stage(
            distinct_encoded(requests.select("request_id", "text"), self.encoder)
        )

    def respond(
        self,
        encoded: Staged,
        k: int = DEFAULT_K,
        info: str = "all",
        strict: bool = False,
        recall: float | None = None,
    ) -> DataFrame:
        """Like `score`, but for requests that are already encoded."""
        valid_requests = encoded.rows.filter("error IS NULL")
        if recall is None:
            hits = search_distinct_queries(valid_requests, self.vectors, k)
        else:
            hits = search_distinct_queries(valid_requests, self.cell_index(), k, recall)
        return responses(encoded, hits, self.corpus, self.products, info, strict)


def _build_example_request(corpus: DataFrame) -> DataFrame:
    """Build a request whose `text` is the first image in path order, without reading the other images."""
    paths = [row.path for row in corpus.select("path").orderBy("path").take(1)]
    return corpus.filter(corpus.path.isin(paths)).selectExpr("bs64 AS text")


def get_encoder_and_embeddings(
    shop: ShopData, encoder: EncoderChoice, bundle_dir: str | None
) -> tuple[Encoder, DataFrame]:
    """Return an encoder and the (path, embedding) rows it produces for the corpus images.

    If `bundle_dir` is set, both are loaded from that bundle, which avoids recomputing the embeddings.
    """
    if bundle_dir is None:
        model = choose_encoder(shop, encoder)
        return model, build_corpus_vectors(shop.files, shop.catalog, model)
    if encoder is not None:
        raise ValueError(
            "a bundle brings its own encoder; pass either encoder or bundle_dir"
        )
    bundle = SearchBundle.load(shop.spark, bundle_dir)
    return bundle.encoder, bundle.vectors
