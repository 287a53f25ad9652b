"""Named queries that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sorthouse.llm.batches import tokenizer_path
from sorthouse.llm.exact_dedup import find_exact_duplicates
from sorthouse.llm.html_extraction import extract_articles
from sorthouse.llm.line_dedup import remove_repeated_runs
from sorthouse.llm.mixing import MixSettings, cyclic_weights, plan_mix
from sorthouse.llm.near_dedup import find_near_duplicates
from sorthouse.llm.packing import tokenize_and_chunk, pack_pieces
from sorthouse.llm.pii import PII_KINDS, detect_pii
from sorthouse.llm.quality import evaluate_quality
from sorthouse.llm.token_counts import count_tokens
from sorthouse.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from sorthouse.sources.storage import join_path

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SOURCE_MIX = MixSettings(cyclic_weights(1, 2, 3), budget=1.0, max_rate=3.0)
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, "documents.parquet"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, "pages.parquet"))


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Return the pieces to pack, each with its token ``ids`` and their CRC32 checksum."""
    pieces = tokenize_and_chunk(
        docs, tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS
    )
    return pieces.select(
        *pieces.drop("ids").columns, F.crc32("ids").alias("ids_crc32"), "ids"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece a sequence and offset, with at most 2,048 tokens per sequence."""
    pieces = checksummed_pieces(read_documents(spark, data_dir))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    plan = plan_mix(read_documents(spark, data_dir), SOURCE_MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block decision and matching rule; unmatched pages are allowed."""
    return apply_url_rules(read_pages(spark, data_dir), URL_RULES)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and truncation point for a 4,096-token context."""
    docs = read_documents(spark, data_dir)
    counts = count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER), CONTEXT_TOKENS)
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", "over_limit", "fit_chars", "fit_tokens"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.8 similarity threshold."""
    return find_near_duplicates(read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the seed spans."""

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_seeds(kind: str) -> Column:
        return F.size(F.filter(seeds, lambda span: span["kind"] == kind)).cast("long")

    seeds = F.filter("spans", lambda span: span["is_seed"])
    return detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_seeds(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(serialize_spans(seeds), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace and identify the one to keep."""
    return find_exact_duplicates(read_documents(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of at least three lines or 200 characters from each document."""
    cleaned = remove_repeated_runs(read_documents(spark, data_dir))
    return cleaned.withColumn("n_removed_lines", F.size("removed_lines").cast("long"))


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing menus, ads and other boilerplate."""
    articles = extract_articles(read_pages(spark, data_dir))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules for its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = evaluate_quality(read_documents(spark, data_dir))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "failed_rules")
