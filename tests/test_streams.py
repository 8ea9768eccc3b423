"""A stream ends with the same table whatever the order of arrival, the batch sizes and the stops on the way."""

import os
import random
import shutil
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelflens.plans.saved_tables import read_saved_table
from shelflens.sources.saved import SavedTable, ScreenedTable
from shelflens.streaming import pictures, products, requests
from shelflens.streaming.runner import Pace, poll_into_table
from tests.support.checks import assert_matches_sql, assert_dataframe_rows, stop_here
from tests.support.made_up import make_noise_image
from tests.support.plain import b64, get_filename, sha256


def check_files(result, shop):
    newest = {
        path: (*versions[-1], len(versions))
        for path, versions in shop.deliveries.items()
    }
    assert_dataframe_rows(
        result,
        "path string, archive_path string, size bigint, sha256 string, n_versions bigint",
        [
            (path, archive, len(content), sha256(content), n)
            for path, (archive, content, n) in newest.items()
        ],
    )


def check_corpus(result, shop):
    assert_dataframe_rows(
        result,
        "path string, image_name string, embedding array<float>, bs64 string",
        [
            (path, get_filename(path), vector, b64(shop.files[path]))
            for path, vector in shop.corpus.vectors.items()
        ],
    )


def check_responses(result, shop):
    assert_dataframe_rows(
        result,
        "request_id bigint, error string, response string",
        shop.responses(),
        parse=["response"],
    )


def check_traffic(result, shop):
    days = defaultdict(Counter)
    for request in shop.requests:
        days[request.received_at.date()].update(
            ["any", request.route, request.error and "error"]
        )
    assert_dataframe_rows(
        result,
        "day date, n_requests bigint, n_text bigint, n_image bigint, n_errors bigint",
        [(day, n["any"], n["text"], n["image"], n["error"]) for day, n in days.items()],
    )


def make_sql_check(statement):
    return lambda result, shop: assert_matches_sql(result, shop, statement)


# Each job, the table that it follows, and the check of its result.
STREAM_CASES = {
    pictures.stream_unpack_archives: ("image_archives", check_files),
    pictures.stream_embed_new_images: ("image_files", check_corpus),
    requests.stream_score_requests: ("search_requests", check_responses),
    requests.stream_request_traffic: ("search_requests", check_traffic),
    pictures.stream_standing_queries: (
        "image_vectors",
        make_sql_check(pictures.STANDING_HITS_SQL),
    ),
    products.stream_catalog_upserts: (
        "product_catalog",
        make_sql_check(products.CURRENT_DESCRIPTIONS_SQL),
    ),
    products.stream_current_stock: (
        "product_status",
        make_sql_check(products.CURRENT_STOCK_SQL),
    ),
}


@pytest.mark.parametrize("job", list(STREAM_CASES)[:4], ids=lambda job: job.__name__)
def test_a_drained_stream_holds_the_whole_table(spark, shop, job):
    STREAM_CASES[job][1](job(spark, shop.folder), shop)


@pytest.mark.parametrize("job", STREAM_CASES, ids=lambda job: job.__name__)
def test_shuffled_late_batches_and_a_stop_change_nothing(
    spark, awkward, tmp_path, monkeypatch, job
):
    table, check = STREAM_CASES[job]
    folder = shutil.copytree(
        awkward.folder,
        tmp_path / "shop",
        ignore=shutil.ignore_patterns(f"{table}.parquet"),
    )
    rows = awkward.arrow(table)
    inbox = folder / f"{table}.parquet"
    order = random.Random(0).sample(range(len(rows)), len(rows))
    inbox.mkdir()

    def deliver(part):
        pq.write_table(rows.take(order[part::3]), inbox / f"{part}.parquet")

    def run():
        return job(
            spark,
            str(folder),
            pace=Pace(files_per_batch=1),
            out_dir=str(tmp_path / "out"),
        )

    # The stop comes after the table has the batch but before the stream has noted that, so it is replayed.
    deliver(0)
    apply = SavedTable.apply
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(
            SavedTable, "apply", lambda *arguments: stop_here(apply(*arguments))
        )
        run()
    deliver(1)
    deliver(2)
    os.utime(inbox / "2.parquet", (10**9, 10**9))
    check(run(), awkward)


def test_a_stream_without_any_file_yet_gives_an_empty_table(spark, tmp_path):
    (tmp_path / "product_status.parquet").mkdir()
    assert products.stream_current_stock(spark, str(tmp_path)).count() == 0


def test_an_upserted_table_is_read_merged_or_not_at_all(spark, awkward, tmp_path):
    for number, part in enumerate(awkward.arrow("product_status").to_batches(300)):
        pq.write_to_dataset(
            part,
            tmp_path / "product_status.parquet",
            basename_template=f"{number}-{{i}}.parquet",
        )
    products.stream_current_stock(
        spark, str(tmp_path), pace=Pace(files_per_batch=1), out_dir=str(tmp_path)
    )
    assert_matches_sql(
        read_saved_table(spark, str(tmp_path), "current_stock"),
        awkward,
        products.CURRENT_STOCK_SQL,
    )
    with pytest.raises(ValueError, match="need their merge rule"):
        SavedTable(spark, f"{tmp_path}/current_stock").read()


def test_pictures_are_embedded_as_they_land_in_a_real_folder(spark, awkward, tmp_path):
    root = tmp_path / "the [store]"
    out = str(tmp_path / "out")
    (root / "all_images" / "sub").mkdir(parents=True)

    def land(files):
        for name, content in files.items():
            (root / "all_images" / name).write_bytes(content)
        return pictures.stream_embed_new_images(
            spark, awkward.folder, store_root=str(root), out_dir=out
        )

    land(
        {
            "1.jpg": make_noise_image(1),
            "not in the catalog.jpg": make_noise_image(2),
            "sub/67.jpg": make_noise_image(3),
        }
    )
    result = land(
        {
            "62 (1).jpg": make_noise_image(4),
            "_61.jpg": make_noise_image(5),
            "2.jpg": b"damaged",
            "3.jpg": b"",
        }
    )

    embedded = {
        f"all_images/{name}.jpg": make_noise_image(seed)
        for name, seed in {"1": 1, "62 (1)": 4, "_61": 5}.items()
    }
    assert_dataframe_rows(
        result.select("path", "embedding"),
        None,
        zip(embedded, map(awkward.encode, embedded.values())),
    )
    quarantined = ScreenedTable(spark, f"{out}/streamed_corpus").quarantined()
    assert_dataframe_rows(
        quarantined.select("path"), None, [("all_images/2.jpg",), ("all_images/3.jpg",)]
    )


def test_polling_goes_on_until_it_is_stopped(spark, tmp_path):
    table = SavedTable(spark, str(tmp_path))
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        poll_into_table(
            table,
            lambda: spark.range(1) if table.last_batch() < 2 else stop_here(),
            Pace(1, "1 second"),
        )
    assert table.read().count() == 3
