"""Conversations stored as one row per turn, gathered into one row each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_turns(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """``(conv_id, turns)``: the turns of each conversation in order, as role and text.

    A null turn number comes first; rows with equal numbers are ordered by role and
    text. Null roles and texts become empty. Rows without an id form one conversation.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.groupBy(F.col(id_col).cast("long").alias("conv_id")).agg(
        F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"], t["text"])).alias("turns"))
