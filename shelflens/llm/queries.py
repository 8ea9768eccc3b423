"""Jobs that run each operator over a full table and return per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.llm import (
    bpe,
    html_extraction,
    mixing,
    quality,
    secret_scan,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from shelflens.llm.embedding_dedup import cluster_by_embedding
from shelflens.llm.starter_pages import generate_starter_pages
from shelflens.llm.tables import read_corpus_table
from shelflens.llm.text import text_or_empty
from shelflens.sources.staging import stage
from shelflens.sources.storage import resolve_output_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def mix_sources(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Return the words each document contributes to a mix of 150% of the corpus. Source weights cycle 5, 2, 1."""
    plan_df = mixing.plan_mix(
        read_corpus_table(spark, data_dir, "documents"), mixing.MixConfig(seed=seed)
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the credentials in each document.

    The per-kind counts and `base_sha256` cover plaintext secrets only. `spans` also includes encoded secrets.
    """

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("plain", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    findings_df = secret_scan.scan_secrets(
        read_corpus_table(spark, data_dir, "documents")
    )
    return findings_df.withColumn(
        "plain", F.filter("spans", lambda span: span.route == "")
    ).select(
        "doc_id",
        *map(count_secrets, secret_scan.SECRET_KINDS),
        F.sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (F.size("spans") - F.size("plain")).cast("long").alias("n_encoded"),
    )


def group_similar_embeddings(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.98
) -> DataFrame:
    """Count each vector's near duplicates within its label and keep the lowest id in each connected component."""
    return cluster_by_embedding(
        read_corpus_table(spark, data_dir, "embeddings"), threshold
    )


def group_similar_texts(
    spark: SparkSession, data_dir: str, *, radius: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate cluster."""
    clusters_df = simhash.cluster_by_simhash(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, radius=radius
    )
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def classify_toxicity(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Score every document for toxicity, training on 80% of the labels and holding out the rest.

    If `out_dir` is set, the model is saved there as ``toxicity_model``. Pass that path as `model_dir` to score other
    documents without labels.
    """
    docs_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    ).eqNullSafe(0)
    if model_dir:
        model = toxicity.ToxicityModel.load(spark, model_dir)
    else:
        model = toxicity.train_toxicity(
            docs_df, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
        )
    if out_dir:
        model.save(spark, f"{out_dir}/toxicity_model")
    scored_df = toxicity.score_toxicity(docs_df, model)
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, *, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Round-trip each document through a BPE tokenizer and return digests of the token ids and decoded text."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return bpe.encode_documents(docs_df, tokenizer, packed=True, decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def evaluate_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: int = quality.CURRENT_POLICY.version,
    out_dir: str | None = None,
) -> DataFrame:
    """Save the quality ledger and return each document's main metrics and policy decision."""
    ledger = quality.build_ledger(read_corpus_table(spark, data_dir, "documents"))
    saved_ledger = quality.save_ledger(
        ledger, f"{resolve_output_folder(spark, out_dir)}/quality_ledger"
    )
    return quality.apply_policy(saved_ledger, quality.POLICIES[policy]).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps(F.col("failed_rules"))).alias("base_failed"),
        "kept",
        "failed_rules",
    )


QUALITY_MEASUREMENTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
           unnest(list_transform(range(1, len(words) - 6), lambda i: array_to_string(words[i:i + 7], ' '))) AS passage
    FROM split),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS word FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def shard_by_bytes(
    spark: SparkSession, data_dir: str, *, shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and keeping identical texts adjacent."""
    metadata_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.text_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    sharded_df = sharding.assign_shards(
        stage(metadata_df).rows, F.col("size"), F.col("text_hash"), shards
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def extract_articles(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Extract each page's main text with a model trained on the starter pages and pages labelled from their markup.

    If `out_dir` is set, the model is saved there as ``extractor_model``. Pass that as `model_dir` to skip training.
    """
    pages_df = read_corpus_table(spark, data_dir, "pages")
    if model_dir:
        weights = html_extraction.load_extractor(spark, model_dir)
    else:
        training_df = stage(
            generate_starter_pages(spark).union(
                html_extraction.label_by_markup(pages_df)
            )
        ).rows
        weights = html_extraction.train_extractor(training_df)
    if out_dir:
        html_extraction.save_extractor(spark, f"{out_dir}/extractor_model", weights)
    extracted_df = html_extraction.extract_main_text(pages_df, weights)
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = BYTE_TOKENIZER,
    out_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to Arrow files, then read them back and return a per-document summary."""
    folder = f"{resolve_output_folder(spark, out_dir)}/token_files"
    token_files.write_token_files(
        read_corpus_table(spark, data_dir, "documents"), folder, tokenizer
    )
    tokens_df = token_files.read_token_files(spark, folder, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
