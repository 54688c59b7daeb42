"""Drops lines matching a template that recurs across documents, such as "Posted by <*> on <*>".

The approach follows log parsing (He et al., 2017): a fixed-depth tree groups lines by token count and leading tokens,
and positions that vary within a leaf become wildcards. A log parser compares each line with earlier ones. This module
uses each token's frequency at its position in the leaf instead, so the result is order-independent and leaves of any
size are only aggregated, never collected.
"""

import re
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.llm.frames import pack_row, let, salted_join, with_group_aggregates
from comeback.llm.texts import Texts, map_texts
from comeback.operators.frames import null_safe_join, apply_bloom_filter
from comeback.session import Staging, stage_table

MIN_DOCUMENTS = 5
LEADING_TOKENS = 2
MIN_CONSTANT_PERCENT = 70
# Constants found in this percentage of all texts only need to make up half of a line, as in "Written by <*>". An absolute
# threshold would not work: in a large corpus, the opening words of ordinary short sentences would reach it too.
WIDESPREAD_PERCENT = 1

WILDCARD = "<*>"
TOKEN_PATTERN = r"\S+"
# Numbers, dates, email addresses and URLs are always treated as variables, regardless of position.
VARIABLE_TOKEN_PATTERN = r"[0-9@]|://"


def find_template_lines(
    docs_df: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    leading_tokens: int = LEADING_TOKENS,
    min_constant_percent: int = MIN_CONSTANT_PERCENT,
    widespread_percent: int = WIDESPREAD_PERCENT,
) -> DataFrame:
    """Return (doc_id, text_key, line_no, template, n_documents, first_doc_id) for each line with a frequent template.

    A template is frequent if it occurs in at least `min_documents` distinct texts; exact duplicates count once. A line
    is generalized only if `min_constant_percent` of its tokens, excluding always-variable ones, are constant and one
    constant contains a letter. Half of its tokens suffice if they also occur in `widespread_percent` of all distinct
    texts. Any other line is its own template. Blank lines have no template.
    """
    is_frequent = F.col("n_documents") >= min_documents
    doc_count = F.count_distinct("text_key")
    widespread_support = -(
        -docs_df.select(_text_key()).distinct().count() * widespread_percent // 100
    )
    with Staging(docs_df.sparkSession) as staging:
        # A template cannot be more frequent than its leaf, so counting leaves first prunes most lines.
        parsed_df = docs_df.select(
            "doc_id",
            _text_key(),
            "text",
            _line_leaf_keys(leading_tokens).alias("leaves"),
        )
        text_leaves_df = parsed_df.select(
            "text_key", F.explode_outer("leaves").alias("leaf")
        ).dropna()
        frequent_leaves_df = (
            text_leaves_df.groupBy("leaf")
            .agg(doc_count.alias("n_documents"))
            .filter(is_frequent)
            .select("leaf")
        )
        lines_df = staging.stage(
            _get_masked_lines(parsed_df, staging.stage(frequent_leaves_df))
        )
        forms_df = lines_df.groupBy("leaf", "form", "masked").agg(
            doc_count.alias("weight")
        )
        templates_df = _infer_templates(
            forms_df, min_documents, min_constant_percent, widespread_support
        )
        line_keys = ["doc_id", "text_key", "line_no"]
        matched_df = salted_join(
            lines_df.select(*line_keys, "form", "line"),
            templates_df,
            ["form"],
            line_keys,
            "left",
        ).select(*line_keys, F.coalesce("template", "line").alias("template"))
        aggregates = {"n_documents": doc_count, "first_doc_id": F.min("doc_id")}
        return stage_table(
            with_group_aggregates(
                staging.stage(matched_df),
                ["template"],
                line_keys,
                is_frequent,
                **aggregates,
            )
        )


def drop_template_lines(
    docs_df: DataFrame, keep_first: bool = False, **parser_options: int
) -> DataFrame:
    """Remove the lines found by `find_template_lines` from `text`, leaving other lines unchanged.

    With `keep_first`, each template's lines are kept in the document with the smallest doc_id that contains it. The
    `n_lines` and `n_dropped_lines` columns are added or replaced.

    Null text stays null and has zero lines. Text with every line removed becomes empty. Lines and texts are parsed in
    full, regardless of length. Duplicate rows count once and get identical results, a null doc_id is never treated as
    the first, and empty input produces an empty result.
    """
    template_lines_df = find_template_lines(docs_df, **parser_options)
    if keep_first:
        template_lines_df = template_lines_df.filter(
            F.col("doc_id").isNull() | (F.col("doc_id") != F.col("first_doc_id"))
        )
    drops_df = template_lines_df.groupBy("doc_id", "text_key").agg(
        F.collect_set("line_no").alias("drops")
    )

    keyed_df = docs_df.select(
        "doc_id", _text_key(), pack_row(docs_df.drop("n_lines", "n_dropped_lines"))
    )
    text = F.col("row.text")
    drop_indices = F.col("drops")

    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), drop_indices
        )
        return F.array_join(F.transform(keep_indices, lambda index: lines[index]), "\n")

    cleaned_text = F.when(drop_indices.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )
    line_counts = {
        "n_lines": F.array_size(F.split(text, "\n")),
        "n_dropped_lines": F.array_size(drop_indices),
    }
    return (
        null_safe_join(keyed_df, drops_df, ["doc_id", "text_key"], "left")
        .withColumns(
            {
                name: F.coalesce(count, F.lit(0)).cast("long")
                for name, count in line_counts.items()
            }
        )
        .withColumn("row", F.col("row").withField("text", cleaned_text))
        .select("row.*", *line_counts)
    )


def _text_key() -> Column:
    return F.xxhash64("text").alias("text_key")


def _line_leaf_keys(leading_tokens: int) -> Column:
    """Hash the parse tree path of each line in `text`. Blank lines map to null."""
    is_variable = re.compile(VARIABLE_TOKEN_PATTERN.encode()).search
    wildcard = WILDCARD.encode()

    def compute_leaf_key(line: bytes) -> int | None:
        tokens = line.split()
        path = [
            wildcard if is_variable(token) else token
            for token in tokens[:leading_tokens]
        ]
        return (
            xxhash.xxh3_64_intdigest(b" ".join(path), seed=len(tokens)) >> 1
            if tokens
            else None
        )

    def compute_leaf_keys(texts: Texts) -> pa.Array:
        keys_per_text = [
            list(map(compute_leaf_key, texts.data[start:end].split(b"\n")))
            for start, end in pairwise(texts.offsets)
        ]
        return pa.array(keys_per_text, pa.list_(pa.int64()))

    return map_texts(compute_leaf_keys, "array<long>", F.col("text"))


def _get_masked_lines(parsed_df: DataFrame, leaves_df: DataFrame) -> DataFrame:
    """Return the whitespace-normalized lines in the given leaves, with their `masked` text and its hash as `form`.

    Bloom filter false positives may let through lines from other leaves.
    """
    entries = F.posexplode_outer(
        F.arrays_zip(F.split("text", "\n").alias("line"), F.col("leaves").alias("leaf"))
    )
    lines_df = parsed_df.select("doc_id", "text_key", entries).selectExpr(
        "doc_id", "text_key", "pos AS line_no", "col.*"
    )
    line = F.col("line")
    masked = F.transform(
        F.split(line, " "),
        lambda token: F.when(token.rlike(VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(
            token
        ),
    )
    return (
        apply_bloom_filter(lines_df.filter(F.col("leaf").isNotNull()), leaves_df)
        .withColumn(
            "line",
            F.array_join(F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0), " "),
        )
        .withColumn(
            "masked",
            F.when(
                line.rlike(VARIABLE_TOKEN_PATTERN), F.array_join(masked, " ")
            ).otherwise(line),
        )
        .withColumn("form", F.unhex(F.md5("masked")))
    )


def _infer_templates(
    forms_df: DataFrame,
    min_documents: int,
    min_constant_percent: int,
    widespread_support: int,
) -> DataFrame:
    """Return (form, template) for the masked lines that have enough constant tokens.

    A token's support is the total weight of the leaf's lines that have it at the same position. A line's support level
    is the support reached by the required percentage of its tokens. Only tokens with more than half that support are
    constants, so even frequent field values, such as month names, stay variable. If half of the line's tokens reach
    `widespread_support`, their support level is tried first, so that a common first name does not split a template.
    """
    tokens = F.col("tokens")
    n_words = F.size(F.array_remove(tokens, WILDCARD))
    tokens_df = (
        forms_df.withColumn("tokens", F.split("masked", " "))
        .withColumns({"length": F.size(tokens), "words": n_words.cast("long")})
        .select(
            "leaf",
            "form",
            "weight",
            "length",
            "words",
            F.posexplode(tokens).alias("position", "token"),
        )
        .filter(F.col("token") != WILDCARD)
    )
    frequent_tokens_df = with_group_aggregates(
        tokens_df,
        ["leaf", "position", "token"],
        ["form"],
        F.col("support") >= min_documents,
        support=F.sum("weight"),
    )
    constants = F.col("constants")

    def find_constants(percent: int, min_support: int) -> Column:
        """Return the line's constants if `percent` of its tokens reach `min_support` and one has a letter, or null."""
        n_required = F.ceil(F.col("words") * percent / 100).cast("int")

        def filter_by_support(support_level: Column) -> Column:
            candidates = F.filter(
                "fields", lambda field: 2 * field.support > support_level
            )
            return F.when(
                (support_level >= min_support)
                & F.exists(candidates, lambda field: field.token.rlike(r"\p{L}")),
                candidates,
            )

        return let(
            F.get(F.sort_array("fields.support", asc=False), n_required - 1),
            filter_by_support,
        )

    def prepend_wildcards(constant: Column, index: Column) -> Column:
        n_wildcards = constant.position - F.coalesce(
            F.get(constants, index - 1).position + 1, F.lit(0)
        )
        return F.concat(F.repeat(F.lit(f"{WILDCARD} "), n_wildcards), constant.token)

    trailing_wildcards = F.repeat(
        F.lit(f" {WILDCARD}"),
        F.col("length") - 1 - F.element_at(constants, -1).position,
    )
    template = F.concat(
        F.array_join(F.transform(constants, prepend_wildcards), " "), trailing_wildcards
    )
    selected_constants = F.coalesce(
        find_constants(min(50, min_constant_percent), widespread_support),
        find_constants(min_constant_percent, 0),
    )
    return (
        frequent_tokens_df.groupBy("form", "length", "words")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", "token", "support"))
            ).alias("fields")
        )
        .withColumn("constants", selected_constants)
        .filter(constants.isNotNull())
        .select("form", template.alias("template"))
    )
