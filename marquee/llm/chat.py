"""Chat training texts from dialogues of several parties, one per point of view.

For every participant the whole dialogue is rendered with that speaker as the
assistant and all others as named users. The mask holds the spans that the assistant
speaks: only these are learnt. Roles in `instructions` (system prompts) take no turn as
assistant and keep their role.

Every dialogue is one text per participant, however long it is, since a turn is learnt
from all that was said before it.

Spans count code points; their end is exclusive. Defined results: a null text is empty;
a null role is the participant `unknown`; turns are ordered by number, null last, and
turns of equal number by a hash of role and text; exactly repeated rows count once if they
have a number, and each time if not; a row without conv_id is a dialogue of its own;
markers in texts and roles are broken up with a space and line breaks in roles become
spaces, so that neither can forge a turn.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import bind, running

LAST = (1 << 63) - 1
CLOSING = "<|end|>\n"


def _rendered(turns: Column, speaker: Column, instructions: Sequence[str]) -> Column:
    """(text, mask) of sorted turns from the speaker's point of view."""
    def head(role: Column) -> Column:
        return F.when(role == speaker, "assistant").when(role.isin(*instructions), role).otherwise(
            F.concat(F.lit("user name="), role))

    opened = F.transform(turns, lambda t: F.struct(
        F.concat(F.lit("<|start|>"), head(t["role"]), F.lit("\n")).alias("opening"), t["text"].alias("text"), (t["role"] == speaker).alias("learnt")))

    def view(parts: Column) -> Column:
        ends = running(F.transform(parts, lambda p: F.length(p["opening"]) + F.length(p["text"]) + len(CLOSING)))
        spans = bind(ends, lambda at: F.transform(parts, lambda p, i: F.struct(
            (F.get(at, i) - len(CLOSING) - F.length(p["text"])).alias("start"), (F.get(at, i) - len(CLOSING)).alias("end"), p["learnt"].alias("learnt"))))
        return F.struct(
            F.array_join(F.transform(parts, lambda p: F.concat(p["opening"], p["text"], F.lit(CLOSING))), "").alias("text"),
            F.transform(F.filter(spans, lambda s: s["learnt"]), lambda s: F.struct(s["start"], s["end"])).alias("mask"))

    return bind(opened, view)


def _unmarked(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def perspectives(turns: DataFrame, instructions: Sequence[str] = ("system",)) -> DataFrame:
    """(conv_id, speaker, turns, text, mask) for every participant of every dialogue.

    turns: (conv_id, turn, role, text); other columns are ignored.
    """
    clean = turns.select(
        "conv_id", "turn", _unmarked(F.regexp_replace(F.coalesce("role", F.lit("unknown")), r"\s*[\r\n]+\s*", " ")).alias("role"),
        _unmarked(F.coalesce("text", F.lit(""))).alias("text"))
    place = F.xxhash64("role", "text")
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    # Rows without a number are told apart by their place in the input; it sorts last, so it decides nothing.
    copy = F.when(F.col("turn").isNull(), F.monotonically_increasing_id())
    said = clean.select("conv_id", alone.alias("alone"), F.struct(
        F.coalesce("turn", F.lit(LAST)).alias("turn"), place.alias("place"), "role", "text", copy.alias("copy")).alias("said"),
    ).groupBy("conv_id", "alone").agg(F.sort_array(F.collect_set("said")).alias("said"))
    speakers = F.filter(F.array_distinct(F.col("said.role")), lambda role: ~role.isin(*instructions))
    return said.select("conv_id", F.explode(speakers).alias("speaker"), "said").select(
        "conv_id", "speaker", F.size("said").alias("turns"),
        _rendered(F.col("said"), F.col("speaker"), instructions).alias("view")).select("conv_id", "speaker", "turns", "view.*")
