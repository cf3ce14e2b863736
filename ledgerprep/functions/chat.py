"""Chat templates: flatten role-tagged messages into one training string."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """A template as per-role prefix and suffix plus text before and after all turns.

    ``prefix`` may contain ``{role}``. No generation prompt is ever appended, so a
    rendered example ends with the closing marker of its last turn.
    """

    name: str
    prefix: str
    suffix: str
    begin: str = ""
    end: str = ""

    def turn_prefix(self, role: str) -> str:
        return self.prefix.replace("{role}", role)


# Role markers of the two model families the corpus is prepared for.
CHATML = ChatTemplate("chatml", prefix="<|im_start|>{role}\n", suffix="<|im_end|>\n")
PHI3 = ChatTemplate("phi3", prefix="<|{role}|>\n", suffix="<|end|>\n", end="<|endoftext|>")

TEMPLATES = {t.name: t for t in (CHATML, PHI3)}


def render_turns(turns: list[tuple[str, Column]], template: ChatTemplate = CHATML) -> Column:
    """Render a fixed list of ``(role, content)`` turns as one ``concat`` (code-generated)."""
    parts: list[Column] = []
    if template.begin:
        parts.append(F.lit(template.begin))
    for role, content in turns:
        parts += [F.lit(template.turn_prefix(role)), content, F.lit(template.suffix)]
    if template.end:
        parts.append(F.lit(template.end))
    return F.concat(*parts)


def render_messages(messages: Column, template: ChatTemplate = CHATML) -> Column:
    """Render an ``array<struct<role, content>>`` of any length; null contents count as empty."""
    head, _, tail = template.prefix.partition("{role}")
    rendered = F.transform(
        messages,
        lambda m: F.concat(F.lit(head), m["role"] if "{role}" in template.prefix else F.lit(""),
                           F.lit(tail), F.coalesce(m["content"], F.lit("")), F.lit(template.suffix)),
    )
    return F.concat(F.lit(template.begin), F.array_join(rendered, ""), F.lit(template.end))
