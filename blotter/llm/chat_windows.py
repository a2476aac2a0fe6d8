"""Cut conversations into training windows of bounded length.

Running totals of tokens over each conversation's turns decide which turns
share a window: each takes turns until the next one would exceed the budget.
Turns are never cut. Each window repeats the conversation's system turn and a
limited stretch of the turns before it. The loss mask covers
the assistant's turns, but not where they are repeated, so each is learnt once.

The template writes a turn as ``### role: text</turn>``. In roles and texts the
characters that control strings need are escaped by a backslash, and
``read_turns`` recovers both exactly.

Running totals are taken over sorted stretches of the table and then joined up,
so a conversation of any length is spread over many tasks. Where the total passes a
multiple of ``STRETCH`` a new window starts, so each such part is cut on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.packing import encoder
from blotter.session import materialize

BUDGET = 2048  # tokens of a window besides the system turn
HISTORY = 256  # of these, at most so many for repeated turns
STRETCH = 64 * BUDGET  # tokens of a conversation whose windows one task chooses
TURN_TOKENS = 8  # tokens that the template adds to a turn, at most

END = "</turn>\n"
CONTROL = re.compile(r"[\\#<:]")
TURN = re.compile(r"### ([^\\:]*(?:\\.[^\\:]*)*): ([^\\<]*(?:\\.[^\\<]*)*)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted window."""
    return [(unescape(m[1]), unescape(m[2])) for m in TURN.finditer(formatted)]


def running_totals(turns: DataFrame, vocabulary: str) -> DataFrame:
    """``conv_id, role, text, tokens, place, before``: each turn's place in its conversation and the tokens before it."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, at, place, before = encoder(vocabulary), None, 0, 0
        for pdf in batches:
            rows = []
            for conv, text in zip(pdf["conv_id"].tolist(), pdf["text"]):
                if conv != at:
                    at, place, before = conv, 0, 0
                tokens = len(encode(text)) // 4 + TURN_TOKENS
                rows.append((tokens, place, before))
                place, before = place + 1, before + tokens
            yield pd.concat([pdf.reset_index(drop=True), pd.DataFrame(rows, columns=["tokens", "place", "before"])], axis=1)

    ordered = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("conv_id", "turn", "role", "text").sortWithinPartitions("conv_id", "turn", "role", "text")
               .withColumn("stretch", F.spark_partition_id()))
    kinds = "conv_id string, role string, text string, stretch int, tokens long, place long, before long"
    measured = materialize(ordered.drop("turn").mapInPandas(measure, kinds), "turns")
    # What a stretch adds to the later stretches of the same conversation: one row for each, few per conversation.
    ends = measured.groupBy("conv_id", "stretch").agg(F.count(F.lit(1)).alias("places"), F.sum("tokens").alias("tokens"))
    earlier = ends.select("conv_id", F.col("stretch").alias("_earlier"), "places", "tokens")
    offsets = (ends.select("conv_id", "stretch").join(earlier, "conv_id").where(F.col("_earlier") < F.col("stretch"))
               .groupBy("conv_id", "stretch").agg(F.sum("places").alias("_places"), F.sum("tokens").alias("_tokens")))
    add = lambda name, extra: (F.col(name) + F.coalesce(extra, F.lit(0))).alias(name)
    return (measured.join(offsets, ["conv_id", "stretch"], "left")
            .select("conv_id", "role", "text", "tokens", add("place", "_places"), add("before", "_tokens")))


class Window:
    """The turns of one window, while it is filled."""

    def __init__(self, conv: str, stretch: int, place: int, before: int, tokens: int, repeated: int):
        self.conv, self.stretch, self.first, self.start = conv, stretch, place, before
        self.with_history = repeated + tokens <= BUDGET
        self.room = BUDGET - repeated if self.with_history else BUDGET
        self.turns: list[tuple[int, str, str, int]] = []
        self.end = before

    def takes(self, conv: str, stretch: int, tokens: int) -> bool:
        return conv == self.conv and stretch == self.stretch and self.end + tokens - self.start <= self.room

    def add(self, place: int, role: str, text: str, before: int, tokens: int) -> None:
        self.turns.append((place, role, text, before))
        self.end = before + tokens

    def history(self) -> int:
        """Tokens of the last turns that the next window repeats."""
        return max((self.end - t[3] for t in self.turns if self.end - t[3] <= HISTORY and (t[0] or t[1] != "system")), default=0)

    def row(self) -> tuple:
        return (self.conv, self.first, self.end, self.with_history, *map(list, zip(*self.turns)))


def cut_windows(totals: DataFrame) -> DataFrame:
    """``conv_id, first_turn, end, with_history, turns``: the windows, each as full as its turns allow."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, window = [c.split()[0] for c in kinds.split(", ")], None
        for pdf in batches:
            done = []
            for conv, stretch, place, role, text, before, tokens in pdf.itertuples(index=False, name=None):
                if window is None or not window.takes(conv, stretch, tokens):
                    follows = window is not None and (window.conv, window.stretch) == (conv, stretch)
                    if window is not None:
                        done.append(window.row())
                    # What stands before a stretch is another task's, so room is left for the longest history.
                    repeated = window.history() if follows else HISTORY if place else 0
                    window = Window(conv, stretch, place, before, tokens, repeated)
                window.add(place, role, text, before, tokens)
            yield pd.DataFrame(done, columns=names)
        if window is not None:
            yield pd.DataFrame([window.row()], columns=names)

    kinds = "conv_id string, first_turn long, end long, with_history boolean, place array<long>, role array<string>, text array<string>, before array<long>"
    return (totals.select("conv_id", F.floor(F.col("before") / STRETCH).alias("stretch"), "place", "role", "text", "before", "tokens")
            .repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "place").mapInPandas(cut, kinds)
            .select("conv_id", "first_turn", "end", "with_history", F.arrays_zip("place", "role", "text", "before").alias("turns")))


def chat_windows(turns: DataFrame, vocabulary: str) -> DataFrame:
    """``conv_id, first_turn, formatted, loss_spans, repeated`` for every window.

    ``turns``: ``conv_id, turn, role, text``; ties in ``turn`` are ordered by role
    and text, a repeated row is a turn of its own, a null role or text is empty.
    ``loss_spans`` are start and end of the assistant texts in ``formatted``, in
    code points; ``repeated`` counts the turns at the start that stand in an
    earlier window. A window repeats no history where its first turn leaves no
    room for it; only a turn longer than the budget exceeds the budget, in a
    window of its own. Turns without a ``conv_id`` are one conversation.
    """
    # As text, ids pass through pandas and joins unchanged even where one is missing.
    turns = turns.withColumn("conv_id", F.coalesce(F.col("conv_id").cast("string"), F.lit("")))
    totals = materialize(running_totals(turns, vocabulary), "totals")
    windows = materialize(cut_windows(totals), "windows")
    is_system = lambda t: (t["place"] == 0) & (t["role"] == "system")
    history = windows.select("conv_id", (F.element_at("turns", -1)["place"] + 1).alias("first_turn"),
                             F.filter("turns", lambda t: (F.col("end") - t["before"] <= HISTORY) & ~is_system(t)).alias("history"))
    system = totals.where("place = 0 and role = 'system'").select("conv_id", F.array(F.struct("place", "role", "text", "before")).alias("system"))
    rows = (windows.select("conv_id", "first_turn", "with_history", "turns")
            .join(history, ["conv_id", "first_turn"], "left").join(system, "conv_id", "left")
            .withColumn("history", F.when(F.col("with_history"), F.col("history")))
            .withColumn("system", F.when(F.col("first_turn") > 0, F.col("system"))))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                again = [t for part in (row.system, row.history) if part is not None for t in part]
                text, spans, length = [], [], 0
                for i, t in enumerate([*again, *row.turns]):
                    head, body = f"### {escape(t['role'])}: ", escape(t["text"])
                    if i >= len(again) and t["role"] == "assistant":
                        spans.append([length + len(head), length + len(head) + len(body)])
                    text += head, body, END
                    length += len(head) + len(body) + len(END)
                out.append((row.conv_id, row.first_turn, "".join(text), spans, len(again)))
            yield pd.DataFrame(out, columns=["conv_id", "first_turn", "formatted", "loss_spans", "repeated"])

    return (rows.mapInPandas(write, "conv_id string, first_turn long, formatted string, loss_spans array<array<int>>, repeated int")
            .withColumn("conv_id", F.nullif("conv_id", F.lit("")).cast("long")))
