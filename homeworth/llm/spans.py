"""Utilities for merging byte spans and removing them from document text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from homeworth.llm import corpus

_EMPTY_SPANS_SQL = "cast(array() AS array<struct<start: bigint, end: bigint>>)"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``row_key, start, end`` rows into a sorted ``spans`` array per key."""
    window_spec = Window.partitionBy("row_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_df = (
        spans.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy("row_key", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
    )
    return merged_df.groupBy("row_key").agg(
        sort_array(collect_list("span")).alias("spans")
    )


def attach_spans(
    docs: DataFrame, spans: DataFrame, **extra_spans: DataFrame
) -> DataFrame:
    """Return each document's ``row_key``, ``doc`` struct, UTF-8 ``bytes`` and merged ``spans``.

    Each DataFrame in ``extra_spans`` is merged into a separate column named after its keyword.
    """
    merged_df = merge_spans(spans)
    for name, extra_df in extra_spans.items():
        merged_df = merged_df.join(
            merge_spans(extra_df).toDF("row_key", name), "row_key", "full"
        )
    joined_df = corpus.join_by_row_key(docs, merged_df).selectExpr(
        "row_key",
        "doc",
        "binary(make_valid_utf8(coalesce(string(doc.text), ''))) AS bytes",
        *[
            f"coalesce({name}, {_EMPTY_SPANS_SQL}) AS {name}"
            for name in ("spans", *extra_spans)
        ],
    )
    return corpus.add_optimizer_barrier(joined_df)


def bytes_outside_spans() -> Column:
    """Return an expression for the ``bytes`` column with all ``spans`` removed."""
    start_sql = "coalesce(get(spans, gap - 1).end, 0)"
    end_sql = "coalesce(get(spans, gap).start, length(bytes))"
    gap_sql = (
        f"string(substring(bytes, int({start_sql}) + 1, int({end_sql} - {start_sql})))"
    )
    return expr(
        f"binary(array_join(transform(sequence(0, size(spans)), gap -> {gap_sql}), ''))"
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the byte ranges in ``spans`` (rows of ``row_key, start, end``) from the documents.

    Partially covered characters are removed entirely. Texts with no spans, including nulls, are
    left unchanged.
    """

    def align_to_char_boundary(offset_sql: str, operator: str) -> str:
        candidates = [f"{offset_sql} {operator} {step}" for step in range(4)]
        cases = (
            f"WHEN substring(bytes, int({candidate}) + 1, 1) NOT BETWEEN X'80' AND X'BF' THEN {candidate}"
            for candidate in candidates
        )
        return f"CASE {' '.join(cases)} END"

    start_sql = align_to_char_boundary("span.start", "-")
    end_sql = align_to_char_boundary("span.end", "+")
    aligned_spans = expr(
        f"transform(spans, span -> named_struct('start', {start_sql}, 'end', {end_sql}))"
    )
    text = when(size("spans") > 0, bytes_outside_spans().cast("string"))
    doc = col("doc").withField("text", text.otherwise(col("doc.text")))
    docs_with_spans = attach_spans(docs, spans).withColumn("spans", aligned_spans)
    return corpus.add_optimizer_barrier(
        docs_with_spans.select(doc.alias("doc"))
    ).select("doc.*")
