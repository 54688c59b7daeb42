"""Build a training stream from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a session, the previous stage's output and the data directory with the other tables. All but the last
preserve their input columns. The operators define how nulls, empty or very long texts and duplicate rows are handled.
Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.llm import tables
from comeback.llm.decontamination import find_contamination
from comeback.llm.frames import pack_row, column, anti_join_ids
from comeback.llm.line_dedup import drop_template_lines
from comeback.llm.mixing import mix_sources, compute_temperature_shares
from comeback.llm.near_dedup import find_near_duplicates
from comeback.llm.queries import apply_rules_from_labels
from comeback.session import Staging, stage_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all those with null or empty text."""
    return (
        apply_rules_from_labels(
            _pack_row_as_struct(docs), tables.read(spark, sf_dir, "labels")
        )
        .filter("kept")
        .select("row.*")
    )


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines, drop documents left blank as a result, and update `n_chars`.

    Each template is kept in the first document containing it, so a text with many near duplicates is not lost entirely.
    """
    cleaned = drop_template_lines(
        docs.select("doc_id", "text", pack_row(docs.drop("text"))), keep_first=True
    )
    is_unchanged = F.col("n_dropped_lines") == 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text")),
        )
    remaining = cleaned.filter(is_unchanged | F.col("text").rlike(r"\S")).select(
        row.alias("row")
    )
    return remaining.select("row.*").select(*map(column, docs.columns))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id in each near-duplicate cluster. Rows sharing a doc_id are kept or dropped together."""
    return anti_join_ids(docs, find_near_duplicates(docs).filter(~F.col("kept")))


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark items."""
    scored_docs = find_contamination(
        _pack_row_as_struct(docs), tables.read(spark, sf_dir, "benchmark")
    )
    return scored_docs.filter(~F.col("contaminated")).select("row.*")


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Build the training stream, weighting each source by the square root of its size. Read it in `position` order."""
    return (
        mix_sources(docs, compute_temperature_shares(docs))
        .filter("selected")
        .drop("selected")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_recurring_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated_documents),
    ("source_mixing", mix_to_target_weights),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = tables.read_texts(spark, sf_dir)
    *cleaning_stages, (_, mixing_stage) = STAGES
    with Staging(spark) as staging:
        for _, stage in cleaning_stages:
            docs = staging.stage(stage(spark, docs, sf_dir))
        return stage_table(mixing_stage(spark, docs, sf_dir))


def _pack_row_as_struct(docs: DataFrame) -> DataFrame:
    """Select doc_id, text and the full row as a struct, to avoid name collisions with columns that operators add."""
    return docs.select("doc_id", "text", pack_row(docs))
