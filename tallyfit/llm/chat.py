"""Format chat records with mixed layouts for fine-tuning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyfit.llm.chat_layouts import DEFAULT_LAYOUTS, Layouts, normalize_turns
from tallyfit.llm.chat_template import ChatTemplate

RESULT_COLUMNS = ("fingerprint", "layout", "turns", "formatted", "loss_mask")


def format_chats(
    records: DataFrame,
    passthrough_cols: Sequence[str],
    json_col: str = "record",
    layouts: Layouts = DEFAULT_LAYOUTS,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Apply the chat template to each record in ``json_col``, returning ``passthrough_cols`` and ``RESULT_COLUMNS``.

    Rows are processed independently, so duplicates are preserved and key skew has no effect. Null roles and text
    become empty strings. For null, malformed or unrecognized records, all result columns but the fingerprint are null.
    Columns outside ``passthrough_cols`` may have any name.
    """
    if conflicting_cols := {name.lower() for name in passthrough_cols}.intersection(
        RESULT_COLUMNS
    ):
        raise ValueError(
            f"Rename {sorted(conflicting_cols)} to keep them beside the result"
        )
    turns = normalize_turns(records, passthrough_cols, json_col, layouts)
    return turns.withColumns(
        {
            "formatted": template.render("turns"),
            "loss_mask": template.loss_mask("turns"),
        }
    )
