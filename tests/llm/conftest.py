"""Fixtures for the sample corpus and a small edge-case corpus. All texts and credentials are synthetic."""

import os
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row record copies size key range kept failed_rules n_words fingerprint spans changed score tie a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "no break and\x1cother\x85spaces 　 are  \n  letters here ",
    "İstanbul ΟΔΟΣ é Straße 😀 日本語 ﬁ K ſ \x00 it's I'LL 12,345.67 <|endoftext|>! <|startoftext|>",
    "same line\nsame line\n\n \nsame line\r\nother\n" * 4,
    "a b c d e f g h " * 3 + "i j k",
    "#*$%&|<> " * 30,
    "x" * 30_000,
]


def prose(seed: int, n_words: int = 60) -> str:
    rng = Random(seed)
    return (
        " ".join(
            "".join(rng.choices("aehilnorst", k=rng.randint(2, 8)))
            for _ in range(n_words)
        )
        + "."
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, source]) tuples."""
    records = [
        (doc_id, text, None, [*source, "web"][0], text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(records, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.create_map(F.lit("extra"), F.lit(1)) for name in CONFLICTING_COLUMNS}
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple]:
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return [(row["doc_id"], row["text"], row["source"]) for row in rows]


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Return edge cases: nulls, a very long text, near-duplicates, and duplicate rows and IDs.

    The data is skewed, with one text appearing in a third of the rows.
    """
    long_text = prose(0, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " more",
        *map(prose, range(1, 30)),
        *[prose(1)] * 25,
    ]
    sources = ["hot", "hot", None, "é", "Z", "😀", "～"]
    rows = [
        (7 * index - 20, text, sources[index % len(sources)])
        for index, text in enumerate(texts)
    ]
    rows += [
        (None, prose(2), "hot"),
        (None, prose(99), None),
        (None, None, "silent"),
        (rows[20][0], prose(98), "Z"),
    ]
    return rows + rows[:3] + [rows[16]] * 4


@pytest.fixture(params=["odd", "empty"])
def table(request, spark, odd_rows) -> tuple[list[tuple], DataFrame]:
    """Return (doc_id, text, source) tuples and the matching DataFrame with conflicting columns added."""
    rows = odd_rows if request.param == "odd" else []
    return rows, with_conflicting_columns(documents(spark, rows))
