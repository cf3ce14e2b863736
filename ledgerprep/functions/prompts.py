"""The chat turns of a training example: system prompt, user narrative and messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.functions.labels import LabelVocabulary
from ledgerprep.functions.text import ABSENT_TEXT, MISSING_TEXT, with_field_text
from ledgerprep.schemas import NARRATIVE_FIELDS

# Prompt wording the fine-tuned model is trained with (system turn opening and closing).
SYSTEM_HEAD = (
    "You are a Senior Financial Forensic Analyst trained to classify payment transactions. "
    "For each transaction, output ONLY the single most applicable fraud classification label. "
    "Valid labels and their definitions:\n"
)
SYSTEM_TAIL = "\nRespond with exactly one label from the list above and nothing else."
LABEL_SEPARATOR = " — "  # space, em dash, space between a label and its definition

# User turn: the lead sentence before the field lines and the question after them.
NARRATIVE_HEAD = "Analyse the following payment transaction and classify it:\n\n"
NARRATIVE_TAIL = "\nWhat is the fraud classification for this transaction?"
CAPTION_WIDTH = 17


def system_prompt_text(vocabulary: LabelVocabulary, head: str = SYSTEM_HEAD, tail: str = SYSTEM_TAIL) -> str:
    """The system turn: task statement, one definition line per label, the one-label rule."""
    lines = [f"{label}{LABEL_SEPARATOR}{vocabulary.descriptions[label]}" for label in vocabulary.labels]
    return head + "\n".join(lines) + tail


def with_narrative(df: DataFrame, out: str = "narrative",
                   fields: Sequence[tuple[str, str]] = NARRATIVE_FIELDS,
                   head: str = NARRATIVE_HEAD, tail: str = NARRATIVE_TAIL,
                   absent: str = ABSENT_TEXT, missing: str = MISSING_TEXT,
                   present_col: str | None = None, extra: Column | None = None) -> DataFrame:
    """Add the user turn: lead sentence, one aligned ``caption: value`` line per field, question.

    ``present_col`` names an ``array<string>`` column of the columns each row's
    source file had (rows from CSV exports with differing headers); a field outside
    it prints ``absent``. ``extra`` is text between the field lines and the question.
    """
    staged = df
    parts: list[Column] = [F.lit(head)]
    temp = []
    for i, (caption, column) in enumerate(fields):
        name = f"__nv_{i}"
        temp.append(name)
        staged = with_field_text(staged, column, name, absent, missing)
        value = F.col(name)
        if present_col is not None:
            value = F.when(F.array_contains(F.col(present_col), F.lit(column)), value).otherwise(F.lit(absent))
        parts += [F.lit(f"  {caption.ljust(CAPTION_WIDTH)}: "), value, F.lit("\n")]
    if extra is not None:
        parts.append(extra)
    parts.append(F.lit(tail))
    return staged.withColumn(out, F.concat(*parts)).drop(*temp)


def message(role: str, content: Column) -> Column:
    """One chat message as ``struct<role, content>``."""
    return F.struct(F.lit(role).alias("role"), content.alias("content"))


def messages_column(system: str | Column, user: Column, assistant: Column | None = None) -> Column:
    """``array<struct<role, content>>`` of the system, user and (when given) assistant turns."""
    system_col = F.lit(system) if isinstance(system, str) else system
    turns = [message("system", system_col), message("user", user)]
    if assistant is not None:
        turns.append(message("assistant", assistant))
    return F.array(*turns)
