"""Aggregate runs of consecutive rows with the same label (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from deskpulse.functions.times import is_within_seconds
from deskpulse.operators.timeline import Timeline, nearest
from deskpulse.sources.schemas import EVENT_ORDER


def summarize_runs(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    max_gap_s: int | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return one row per run of consecutive rows with the same key and ``label_col``, ignoring duplicates.

    A gap of more than ``max_gap_s`` starts a new run, and a null label ends a run without starting
    another. The output contains the keys, label, ``aggregates``, ``first_seq``, ``started_at``,
    ``ended_at``, and the timestamps of the adjacent rows, ``preceded_at`` and ``followed_at``.
    Aggregates must ignore all-null rows: for example, use ``count("seq")`` rather than ``count("*")``.
    """
    label = col(label_col)
    previous_label = col(f"previous.{label_col}")
    is_same_run = label.eqNullSafe(previous_label)
    if max_gap_s is not None:
        is_same_run &= is_within_seconds("previous.ts", "ts", max_gap_s)
    timeline = (
        Timeline.with_previous(df, keys, EVENT_ORDER, label_col)
        .where(label.isNotNull() | previous_label.isNotNull())
        .with_columns(_begins=~is_same_run)
        .before(_earlier_run=nearest(when(col("_begins"), col("seq"))))
    )

    # Emit each row for its own run. Also emit boundary rows for the previous run, to set its followed_at.
    is_boundary = col("_begins")
    is_member = col("_is_member")
    run_rows = (
        timeline.rows.withColumn("_is_member", explode(lit([True, False])))
        .where(
            when(is_member, label.isNotNull()).otherwise(
                is_boundary & previous_label.isNotNull()
            )
        )
        .select(
            *keys,
            when(is_member & is_boundary, col("seq"))
            .otherwise(col("_earlier_run"))
            .alias("first_seq"),
            when(is_member, label).otherwise(previous_label).alias(label_col),
            when(is_member & is_boundary, col("previous.ts")).alias("preceded_at"),
            when(~is_member, col("ts")).alias("followed_at"),
            *(
                when(is_member, col(name)).alias(name)
                for name in df.columns
                if name not in (*keys, label_col)
            ),
        )
    )
    return run_rows.groupBy("first_seq", *keys, label_col).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.max("preceded_at").alias("preceded_at"),
        F.max("followed_at").alias("followed_at"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
