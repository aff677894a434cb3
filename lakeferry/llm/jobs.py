"""Jobs that run each corpus operator on a full table with its production settings.

``data_dir`` contains ``documents`` (doc_id, text, lang, source), ``embeddings`` (vec_id,
embedding), ``pages`` (page_id, url) and ``benchmark`` (item_id, text), each as ``NAME.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    inline,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
    when,
)

from lakeferry.llm.decontamination import mark_contamination
from lakeferry.llm.language_id import identify_languages, train_language_id
from lakeferry.llm.licenses import scan_licenses
from lakeferry.llm.lm_scoring import score_documents, train_language_model
from lakeferry.llm.mixing import round_robin_weights, plan_mix
from lakeferry.llm.near_duplicates import MinHashSettings, near_duplicate_groups
from lakeferry.llm.sharding import assign_shards, equal_weight_shards, rendezvous_shard
from lakeferry.llm.token_files import read_token_files, write_token_files
from lakeferry.llm.top_k import top_k_products
from lakeferry.llm.url_filter import classify_urls
from lakeferry.sources.scratch import scratch_path
from lakeferry.sources.tables import table_path

SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 16
END_OF_DOCUMENT_ID = 2

# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Advertising, adult, gambling and spam sites, under each top-level domain they use.
BLOCKED_DOMAINS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 matches by inner product for every 100th vector.

    Components are quantized to units of 1/1024. Null vectors and vectors with a null or non-finite
    component are excluded.
    """

    def to_fixed_point(x: Column) -> Column:
        return when(F.abs(x) < float("inf"), floor(1024 * x.cast("double")))

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", to_fixed_point).alias("vector")
    )
    return top_k_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words sampled per document for a corpus-sized mix, with at most three copies."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% from training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    docs = docs.withColumn("held_out", _in_fold(2, of=4))
    predictions = identify_languages(
        docs, train_language_id(docs.filter(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to ``BLOCKED_DOMAINS``."""
    pages = read_corpus_table(spark, data_dir, "pages")
    rules = _constant_table(spark, URL_RULES, "host", "path", "verdict")
    domains = _constant_table(spark, zip(BLOCKED_DOMAINS), "host")
    return classify_urls(pages, rules, domains).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back for their offsets and checksums."""
    path = output_dir or scratch_path(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, path, tokenizer_path, END_OF_DOCUMENT_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's highest-coverage license and all notices with their positions."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "license", "coverage", "licenses", "notices")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with word-bigram Jaccard similarity >= 0.8 and mark one per group as kept."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, MinHashSettings(shingle_words=2))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot by ID, and report its shard if one more were added."""
    content = coalesce("text", lit("")).cast("binary")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    new_shard = rendezvous_shard(col("doc_id"), equal_weight_shards(SHARDS + 1))
    return assign_shards(docs, equal_weight_shards(SHARDS)).withColumn(
        "grown_shard", new_shard
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return mark_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model with a 20% holdout and compute each document's log-probability."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", _in_fold(1, of=5).alias("held_out"), "text")
    model = train_language_model(docs.filter(~col("held_out")))
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


JOBS = {
    job.__name__: job
    for job in (
        top_k_search,
        source_mix,
        language_id,
        url_verdicts,
        token_files,
        license_scan,
        near_duplicates,
        document_shards,
        benchmark_overlap,
        lm_scores,
    )
}


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _constant_table(spark: SparkSession, rows, *names: str) -> DataFrame:
    """Build a DataFrame from literals so that reading it needs no Python worker."""
    records = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(inline(records).alias(*names))
