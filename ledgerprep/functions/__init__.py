"""Column expressions: labels, field text, prompts, chat templates and tokens."""

from ledgerprep.functions.chat import CHATML, PHI3, TEMPLATES, ChatTemplate, render_messages, render_turns
from ledgerprep.functions.labels import (
    LABEL_ORDER,
    LabelVocabulary,
    canonical_label,
    clean_labels,
    fill_flag,
    fill_type,
    flag_is_zero,
    label_key,
    strip_unicode,
    with_label,
)
from ledgerprep.functions.prompts import messages_column, system_prompt_text, with_narrative
from ledgerprep.functions.text import with_field_text, with_float_text
from ledgerprep.functions.tokens import EOS_ID, token_array, token_count, token_id, token_ids

__all__ = [
    "CHATML", "PHI3", "TEMPLATES", "ChatTemplate", "render_messages", "render_turns",
    "LABEL_ORDER", "LabelVocabulary", "canonical_label", "clean_labels", "fill_flag", "fill_type",
    "flag_is_zero", "label_key", "strip_unicode", "with_label",
    "messages_column", "system_prompt_text", "with_narrative",
    "with_field_text", "with_float_text",
    "EOS_ID", "token_array", "token_count", "token_id", "token_ids",
]
