"""Shared DataFrame helpers for the corpus operators: column utilities and skew-resistant joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.functions.columns import alias_columns
from comeback.operators.frames import apply_bloom_filter

# One salt per bit of a long, so a single bitmask can track the salts a group uses.
NUM_SALTS = 64
# 16 MB of ids.
MAX_BROADCAST_IDS = 2_000_000


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row. Spark would re-evaluate it at each use inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate `struct` once per row and add its fields as columns, replacing any with the same names."""
    fields = F.inline(F.array(struct))
    other_columns = df.drop(*df.select(fields).columns).columns
    return df.select(*map(column, other_columns), fields)


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a `row` struct to avoid clashes with temporary columns. Unpack with `select("row.*")`."""
    return F.struct(*map(column, df.columns)).alias("row")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group aggregates to each row and drop the groups that fail `having`. Keys must be non-null.

    Unlike a window function, this does not need a whole group in one task. Rows are salted by `salt_columns`, and each
    group's aggregates are replicated only for the salts it uses, so small groups add no overhead.
    """
    salted_df = _with_salt(df, salt_columns)
    groups_df = salted_df.groupBy(*keys).agg(
        *alias_columns(aggregates), _salt_bitmask()
    )
    if having is not None:
        groups_df = groups_df.filter(having)
    return salted_df.join(_explode_salts(groups_df), [*keys, "_salt"]).drop("_salt")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a lookup table of any size with one row per key, salting the join keys to handle skew."""
    salted_df = _with_salt(df, salt_columns)
    matched_lookup_df = lookup_df.join(
        salted_df.groupBy(*keys).agg(_salt_bitmask()), list(keys)
    )
    return salted_df.join(
        _explode_salts(matched_lookup_df), [*keys, "_salt"], how
    ).drop("_salt")


def semi_join_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep documents whose doc_id is in `ids_df`, which should be cheap to scan. Few unmatched texts are shuffled."""
    ids_df = ids_df.select(F.col("doc_id").cast(docs_df.schema["doc_id"].dataType))
    if ids_df.count() <= MAX_BROADCAST_IDS:
        return _filter_by_id(docs_df, F.broadcast(ids_df), "left_semi")
    return _filter_by_id(apply_bloom_filter(docs_df, ids_df), ids_df, "left_semi")


def anti_join_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep documents whose doc_id is not in `ids_df`, which should be cheap to scan."""
    ids_df = ids_df.select("doc_id")
    return _filter_by_id(
        docs_df,
        F.broadcast(ids_df) if ids_df.count() <= MAX_BROADCAST_IDS else ids_df,
        "left_anti",
    )


def _filter_by_id(docs_df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    return docs_df.join(ids_df, "doc_id", how).select(*map(column, docs_df.columns))


def _with_salt(df: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_columns), NUM_SALTS).cast("int")
    )


def _salt_bitmask() -> Column:
    return F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts")


def _explode_salts(groups_df: DataFrame) -> DataFrame:
    replicated_df = groups_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    return replicated_df.filter(F.bit_get("_salts", "_salt") == 1).drop("_salts")
