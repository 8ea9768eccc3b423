import pytest
from pyspark.sql import functions as F

from shelflens.encoders import Encoder
from shelflens.operators.corpus import CorpusError, require_aligned
from shelflens.plans import corpus
from shelflens.sources.database import TableExistsError
from shelflens.sources.saved import SavedTable, ScreenedTable
from shelflens.sources.storage import unique_name
from tests.support.checks import assert_dataframe_rows
from tests.support.plain import b64, get_filename, parse_product_id


class LengthEncoder(Encoder, kind="length"):
    """Stub encoder that embeds each input as a one-element vector holding its length."""

    def embed_texts(self, df, input_col, output_col):
        return df.withColumn(
            output_col,
            F.when(
                F.col(input_col).isNotNull(), F.array(F.length(input_col).cast("float"))
            ),
        )

    embed_pictures = embed_texts

    def write(self, spark, folder):
        return {}

    @classmethod
    def read(cls, spark, folder, settings):
        return cls()


def test_embeddings_equal_sum_of_pixel_weights(spark, shop):
    database = unique_name("shop")
    result_df = corpus.build_image_embeddings(spark, shop.folder, database=database)
    assert_dataframe_rows(
        result_df, "path string, embedding array<float>", shop.corpus.vectors.items()
    )
    assert_dataframe_rows(
        spark.table(f"{database}.image_embeddings_quarantine").select("path"),
        None,
        zip(shop.unreadable),
    )


def test_embeddings_use_saved_custom_encoder(spark, awkward, tmp_path):
    LengthEncoder().save(spark, str(tmp_path))
    result_df = corpus.build_image_embeddings(
        spark, awkward.folder, encoder=str(tmp_path)
    )
    assert_dataframe_rows(
        result_df,
        None,
        [
            (path, [len(content)])
            for path, content in awkward.indexable(awkward.files).items()
        ],
    )


@pytest.mark.parametrize(
    "job", [corpus.build_image_paths, corpus.build_image_embeddings]
)
def test_replacing_existing_table_requires_overwrite(spark, awkward, open_shop, job):
    database = unique_name("shop")
    single_product_dir = open_shop("lone").folder
    table = f"{database}.{job.__name__.removeprefix('build_')}"
    initial_count = job(spark, awkward.folder, database=database).count()
    with pytest.raises(TableExistsError):
        job(spark, single_product_dir, database=database)
    assert spark.table(table).count() == initial_count > 1
    job(spark, single_product_dir, database=database.upper(), overwrite=True)
    assert spark.table(table).count() == 1


def test_saved_corpus_aligns_paths_embeddings_and_images(spark, shop, tmp_path):
    assert_dataframe_rows(
        corpus.build_search_corpus(spark, shop.folder, out_dir=str(tmp_path)),
        "path string, image_name string, product_id bigint, embedding array<float>, bs64 string",
        [
            (
                path,
                get_filename(path),
                parse_product_id(path),
                vector,
                b64(shop.files[path]),
            )
            for path, vector in shop.corpus.vectors.items()
        ],
    )
    quarantined_df = ScreenedTable(spark, f"{tmp_path}/search_corpus").quarantined()
    assert_dataframe_rows(quarantined_df.select("path"), None, zip(shop.unreadable))


@pytest.mark.parametrize(
    "odd_row",
    [
        ("a", [1.0], "QQ=="),
        ("b", None, "QQ=="),
        ("b", [1.0], None),
        ("b", [1.0, 2.0], ""),
    ],
)
def test_rejects_misaligned_corpus(spark, odd_row):
    df = spark.createDataFrame(
        [("a", [1.0], "QQ=="), odd_row],
        "path string, embedding array<float>, bs64 string",
    )
    with pytest.raises(CorpusError, match="not aligned"):
        require_aligned(df.withColumn("error", F.lit(None)))


def expected_refreshed_corpus(shop):
    old_vectors = shop.corpus.vectors
    new_vectors = shop.corpus_of(shop.unpacked_files).vectors

    def get_change_type(path):
        if path in old_vectors and path in new_vectors:
            return (
                "unchanged"
                if shop.files[path] == shop.unpacked_files[path]
                else "updated"
            )
        return "inserted" if path in new_vectors else "deleted"

    return [
        (path, get_change_type(path), new_vectors.get(path))
        for path in old_vectors | new_vectors
    ]


def test_incremental_refresh_matches_full_rebuild(spark, shop):
    schema = "path string, change string, embedding array<float>"
    assert_dataframe_rows(
        corpus.refresh_corpus_from_archives(spark, shop.folder),
        schema,
        expected_refreshed_corpus(shop),
    )


def test_refresh_writes_only_changed_images(spark, awkward, tmp_path):
    corpus.refresh_corpus_from_archives(spark, awkward.folder, out_dir=str(tmp_path))
    written_df = spark.read.parquet(
        SavedTable(spark, f"{tmp_path}/delivered_corpus").folders()[-1]
    ).select("image_name")
    assert_dataframe_rows(
        written_df, None, zip(["4.jpg", "5.jpg", "10.jpg", "13.jpg", "59.jpg"])
    )
