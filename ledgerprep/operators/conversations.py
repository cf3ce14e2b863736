"""Multi-turn conversations rendered as one chat-template training string each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprep.functions.chat import CHATML, ChatTemplate, render_messages


def render_conversations(turns: DataFrame, template: ChatTemplate = CHATML, conv_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``n_turns`` and its turns rendered in turn order.

    Identical rows count once (removed by a partial aggregate before the shuffle);
    rows without turn or role are left out; a null text renders as empty. Turns tie
    by role, then text, in code-point order.
    """
    distinct = (turns.where(F.col(turn_col).isNotNull() & F.col(role_col).isNotNull())
                .select(conv_col, turn_col, role_col, text_col).distinct())
    msgs = F.array_sort(F.collect_list(F.struct(
        F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("content"))))
    grouped = distinct.groupBy(conv_col).agg(msgs.alias("_msgs"))
    return grouped.select(
        F.col(conv_col).alias("conv_id"),
        F.size("_msgs").cast("int").alias("n_turns"),
        render_messages(F.col("_msgs"), template).alias("text"))
