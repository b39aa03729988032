"""Conversations as training text, with a flag for what the loss covers.

A finite-state machine over the roles checks the order of turns, and a template turns
them into text segments.  Control strings of the template that occur in a role or text
are escaped, so the output reads back without loss.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.common import map_arrow


@dataclass(frozen=True)
class Template:
    """How turns are marked, whose text is learned, and which role may follow which."""

    open: str = "[INST] "
    named: str = " [SAID] "
    close: str = " [/INST]</s>"
    controls: tuple[str, ...] = ("[INST]", "[/INST]", "</s>", "<s>", "[SAID]")
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",),
        "assistant": ("user",)})
    ends: frozenset[str] = frozenset({"assistant"})

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        starts = re.compile(f"(?=(?:{'|'.join(map(re.escape, self.controls))}))(.)", re.DOTALL)
        return starts.sub(r"\1\\", text)  # also where control strings overlap

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def problem(self, roles: list[str]) -> str | None:
        """Where the order of turns breaks, or null."""
        state = "start"
        for number, role in enumerate(roles):
            if role not in self.follows.get(state, ()):
                return f"turn {number}: {role or 'no role'} after {state}"
            state = role
        return None if state in self.ends else f"ends after {state}"

    def segments(self, turns: list[tuple[str, str]]) -> list[tuple[str, bool]]:
        """(text, whether the loss covers it) in order."""
        out = []
        for role, text in turns:
            out += [(self.open + self.escape(role) + self.named, False),
                    (self.escape(text), role in self.learned), (self.close, False)]
        return out

    def read(self, text: str) -> list[tuple[str, str]]:
        """The turns behind a formatted text."""
        turns = []
        for part in text.split(self.close)[:-1]:
            role, _, said = part[len(self.open):].partition(self.named)
            turns.append((self.unescape(role), self.unescape(said)))
        return turns


_SEGMENTS = "conv_id long, problem string, segments array<struct<text:string,loss:boolean>>"


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """``(conv_id, problem, segments)`` of every conversation.

    ``turns(conv_id, turn, role, text)`` are ordered by turn, rows without a turn first
    and ties by role and text.  Null roles and texts count as empty.  Conversations whose
    turns are out of order are formatted too; ``problem`` says what is wrong with them.
    One conversation is one text, so it is put together in one task.
    """
    def step(batch):
        import pyarrow as pa

        problems, segments = [], []
        for rows in batch.column(1).to_pylist():
            said = [(r["role"], r["text"]) for r in rows]
            problems.append(template.problem([role for role, _ in said]))
            segments.append([{"text": t, "loss": x} for t, x in template.segments(said)])
        kind = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
        return {"conv_id": batch.column(0), "problem": pa.array(problems, pa.string()),
                "segments": pa.array(segments, kind)}

    full = lambda c: F.coalesce(c, F.lit("")).alias(c)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"),
                        F.struct("turn", full("role"), full("text")).alias("row"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return map_arrow(grouped, step, _SEGMENTS)


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Digests of what the formatted conversations say, read back from the output."""
    def step(batch):
        from hashlib import sha256

        out: dict = {k: [] for k in ("n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                     "formatted_chars")}
        for segments in batch.column(1).to_pylist():
            whole = "".join(s["text"] for s in segments)
            said = template.read(whole)
            learned = "".join(template.unescape(s["text"]) for s in segments if s["loss"])
            digest = sha256("".join(f"{r}\n{t}\n" for r, t in said).encode())
            for column, value in zip(out.values(), (
                    len(said), digest.hexdigest(), len(learned),
                    sha256(learned.encode()).hexdigest(), len(whole))):
                column.append(value)
        return {"conv_id": batch.column(0), **out, "problem": batch.column(2)}

    formatted = format_conversations(turns, template).select("conv_id", "segments", "problem")
    return map_arrow(formatted, step, "conv_id long, n_turns long, turns_sha256 string, "
                     "loss_chars long, loss_sha256 string, formatted_chars long, problem string")
