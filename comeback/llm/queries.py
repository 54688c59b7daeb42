"""Queries that apply each corpus operator to its full input table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.llm import tables
from comeback.llm.chat import audit_conversations, format_conversations
from comeback.llm.decontamination import find_contamination
from comeback.llm.extraction import extract_articles
from comeback.llm.frames import semi_join_ids
from comeback.llm.line_dedup import drop_template_lines
from comeback.llm.mixing import mix_sources, compute_temperature_shares
from comeback.llm.near_dedup import find_near_duplicates
from comeback.llm.quality_classifier import fit_quality_model
from comeback.llm.quality_rules import apply_quality_rules, fit_log_ratios
from comeback.llm.substring_dedup import remove_duplicate_substrings
from comeback.llm.token_counts import apply_edits, count_tokens


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a third from training for evaluation."""
    docs = tables.read_texts(spark, data_dir)
    labels = (
        tables.read(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )
    scored = fit_quality_model(docs, labels).score(docs)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, a digest of the matched items, and the offset of the first match."""
    contamination = find_contamination(
        tables.read_texts(spark, data_dir), tables.read(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.get("spans", 0).start.alias("first_hit_offset"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and flag whether it is similar enough to trusted documents to keep."""
    scored = apply_rules_from_labels(
        tables.read_texts(spark, data_dir), tables.read(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "log_ratio")


def apply_rules_from_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply the quality rules, using documents labelled as good and not as toxic for the trusted set."""
    trusted = labels.filter((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1))
    return apply_quality_rules(docs, fit_log_ratios(docs, semi_join_ids(docs, trusted)))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents their training stream positions, weighting each source by the square root of its size."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, compute_temperature_shares(docs))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    cleaned = drop_template_lines(
        tables.read_texts(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select("doc_id", "n_lines", "n_dropped_lines", "text")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones in spans of 50+ bytes, with a digest of the rest."""
    deduplicated = remove_duplicate_substrings(
        tables.read_texts(spark, data_dir).select("doc_id", "text")
    )
    n_spans = F.size("spans").cast("long").alias("n_spans")
    digest = F.sha2("kept_bytes", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return find_near_duplicates(tables.read_texts(spark, data_dir))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from each web page as plain text."""
    return extract_articles(tables.read(spark, data_dir, "pages"))


def chat_formatting(conversations: DataFrame) -> DataFrame:
    """Format the conversations and compute digests of the content decoded from the token ids and masks."""
    return audit_conversations(format_conversations(conversations))


def token_counts(docs: DataFrame) -> DataFrame:
    """Count each document's tokens before and after its `edits`, and the characters that had to be re-encoded."""
    with_counts = count_tokens(docs).withColumns(
        {"n_chars": F.length("text").cast("long"), "before": F.col("n_tokens")}
    )
    return apply_edits(with_counts).select(
        "doc_id",
        F.coalesce("n_chars", F.lit(0)).alias("n_chars"),
        F.col("before").alias("n_tokens"),
        F.col("n_tokens").alias("n_tokens_after_edits"),
        "n_chars_reencoded",
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
