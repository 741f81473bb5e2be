"""Apply lexicon edits and track when they took effect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    max_by,
    struct,
    unix_micros,
    xxhash64,
)

from moodline.operators.ordered import RunningTotal, running_totals


def apply_edits(lexicon: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert each token's latest edit into the lexicon. A null valence deletes the token."""
    latest_edits = edits.groupBy("token").agg(
        max_by("valence", struct("edited_at", "edit_id")).alias("valence")
    )
    return lexicon.join(latest_edits, "token", "anti").unionByName(
        latest_edits.dropna(subset="valence")
    )


def build_valence_history(lexicon: DataFrame, edits: DataFrame) -> DataFrame:
    """Return every (token, valence) version, effective from ``since`` in epoch microseconds."""
    changes = edits.groupBy("token", unix_micros("edited_at").alias("since")).agg(
        max_by("valence", "edit_id").alias("valence")
    )
    return lexicon.select(
        "token", "valence", lit(-(2**63)).alias("since")
    ).unionByName(changes)


def with_last_edit(df: DataFrame, edits: DataFrame, time_col: str) -> DataFrame:
    """Add ``lexicon_as_of``: the latest edit time at or before ``time_col``, or null if none."""
    edit_times = edits.select(
        col("edited_at").alias(time_col), col("edited_at").alias("_edit")
    )
    combined_df = df.unionByName(edit_times, allowMissingColumns=True)
    last_edit = {"lexicon_as_of": RunningTotal("max", col("_edit"))}
    # The hash lets rows with the same timestamp be split across partitions.
    order = [time_col, isnull("_edit"), xxhash64(*df.columns)]
    return (
        running_totals(combined_df, [], order, last_edit)
        .filter(isnull("_edit"))
        .drop("_edit")
    )
