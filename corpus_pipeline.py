"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, redact, mix and encode.

Each stage consumes the output of the previous one. All but the last return the `documents` schema and drop any extra
columns. Null text is treated as empty, null IDs and sources are treated as regular values, and every stage accepts
an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from shelflens.llm.bpe import encode_documents
from shelflens.llm.mixing import mix_documents
from shelflens.llm.quality import keep_passing
from shelflens.llm.queries import WORD_TOKENIZER
from shelflens.llm.secret_scan import redact_secrets
from shelflens.llm.simhash import drop_near_duplicates
from shelflens.llm.tables import read_corpus_table
from shelflens.sources.storage import (
    get_current_release,
    new_release,
    resolve_output_folder,
    escape_glob,
)

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, such as those with no text."""
    return keep_passing(docs.select(DOCUMENT_COLUMNS))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster, and drop exact duplicate rows."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, radius=3
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plaintext and encoded credentials with a placeholder. No documents are dropped."""
    return redact_secrets(docs.select(DOCUMENT_COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source approximates its target word count."""
    return mix_documents(docs.select(DOCUMENT_COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row of the mixed corpus, returning `doc_id`, `n_tokens`, `token_ids` and the `decoded` text."""
    return encode_documents(docs, WORD_TOKENIZER, decode=True)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each stage's output is written under `out_dir` and read back."""
    output_root = resolve_output_folder(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        with new_release(spark, f"{output_root}/{stage_name}") as release_dir:
            transform(spark, docs, sf_dir).write.parquet(release_dir)
        docs = spark.read.parquet(
            escape_glob(get_current_release(spark, f"{output_root}/{stage_name}"))
        )
    return docs
