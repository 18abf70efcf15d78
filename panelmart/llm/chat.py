"""Chat formatting: conversations of turns to one training text each, with a loss mask.

Everything is a Spark expression. Texts are escaped row by row before the turns
of a conversation meet, so what is grouped only has to be sorted and joined.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """The control strings that mark turns, and others that texts must not hold either.

    A control string in a text gets a backslash after its first character; one
    that has backslashes there gets one more. Taking one away again restores
    the text exactly.
    """

    turn_start: str = "<|start_header_id|>"
    role_end: str = "<|end_header_id|>\n\n"
    turn_end: str = "<|eot_id|>"
    reserved: tuple[str, ...] = (
        "<|begin_of_text|>", "<|end_of_text|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]",
    )

    def __post_init__(self) -> None:
        firsts, rests = self._parts()
        if any(first in rest for first in firsts for rest in rests) or "\\" in firsts or "" in rests:
            raise ValueError("the first character of a control string may not occur later in any of them")

    def _parts(self) -> tuple[set[str], list[str]]:
        controls = [c.strip() for c in (self.turn_start, self.role_end, self.turn_end, *self.reserved)]
        return {c[:1] for c in controls}, [c[1:] for c in controls]

    def _pattern(self, slashes: str) -> str:
        firsts, rests = self._parts()
        first = "".join(re.escape(c) for c in sorted(firsts))
        return f"([{first}]){slashes}(" + r"\\*(?:" + "|".join(re.escape(r) for r in rests) + "))"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._pattern(""), r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._pattern(r"\\"), "$1$2")


def format_conversations(
    turns: DataFrame,
    template: Template = Template(),
    trained_role: str = "assistant",
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: its id and ``segments``, pieces of text with a flag ``trained``.

    The segments joined (``whole_text``) are the training text; the loss is taken
    on those that are trained, the bare texts of ``trained_role``. Turns are
    sorted by number, missing ones first, then by role and text; repeated rows
    all stay. Neighbouring turns of one role share a header, and each keeps its
    own end mark. Null texts and roles are empty ones. A row without an id is a
    conversation of its own. A conversation becomes one row, so its text has to
    fit in one (2 GB).
    """
    role, text = (template.escape(F.coalesce(F.col(c), F.lit(""))) for c in (role_col, text_col))
    row = F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")).alias("row")
    alone = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id()).alias("alone")
    rows = turns.select(F.col(id_col).alias("conv"), alone, row).groupBy("conv", "alone")
    rows = rows.agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def role_changes(i: Column) -> Column:
        return F.coalesce(F.get("rows", i - 1)["role"] != F.get("rows", i)["role"], F.lit(True))

    def merged(first: Column, k: Column) -> Column:
        size = F.coalesce(F.get("firsts", k + 1), F.size("rows")) - first
        same = F.slice("rows", first + 1, size)
        return F.struct(F.get("rows", first)["role"].alias("role"), F.transform(same, lambda t: t["text"]).alias("texts"))

    def segment(text: Column, trained: bool) -> Column:
        return F.struct(text.alias("text"), F.lit(trained).alias("trained"))

    def written(run: Column) -> Column:
        header = F.concat(F.lit(template.turn_start), run["role"], F.lit(template.role_end))
        end = F.lit(template.turn_end)
        learned = F.flatten(F.transform(run["texts"], lambda t: F.array(segment(t, True), segment(end, False))))
        given = F.array_join(F.transform(run["texts"], lambda t: F.concat(t, end)), "")
        return F.when(
            run["role"] == trained_role, F.concat(F.array(segment(header, False)), learned)
        ).otherwise(F.array(segment(F.concat(header, given), False)))

    firsts = F.filter(F.sequence(F.lit(0), F.size("rows") - 1), role_changes)
    runs = rows.withColumn("firsts", firsts).withColumn("runs", F.transform("firsts", merged))
    return runs.select(F.col("conv").alias(id_col), F.flatten(F.transform("runs", written)).alias("segments"))


def whole_text(segments: Column) -> Column:
    """The training text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column, template: Template = Template()) -> Column:
    """All text that the loss is taken on, as it was before formatting."""
    learned = F.filter(segments, lambda s: s["trained"])
    return F.array_join(F.transform(learned, lambda s: template.unescape(s["text"])), "")


def read_turns(text: Column, template: Template = Template()) -> Column:
    """The turns of a training text, each with its role and text, as they were before formatting."""

    def turns(run: Column) -> Column:
        role = F.substring_index(run, template.role_end, 1)
        texts = F.split(run, re.escape(template.role_end), 2)[1]
        ended = F.split(texts, re.escape(template.turn_end))
        return F.transform(
            F.slice(ended, 1, F.size(ended) - 1),
            lambda t: F.struct(template.unescape(role).alias("role"), template.unescape(t).alias("text")),
        )

    runs = F.split(text, re.escape(template.turn_start))
    return F.flatten(F.transform(F.slice(runs, 2, F.size(runs)), turns))
