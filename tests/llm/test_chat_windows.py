"""Windows of conversations made up for these tests."""

import random

import pytest

from blotter.llm import chat_windows, packing

HISTORY, BUDGET, EXTRA = chat_windows.HISTORY, chat_windows.BUDGET, chat_windows.TURN_TOKENS


def _windows(spark, rows):
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    out = chat_windows.chat_windows(frame, packing.rank_file())
    return sorted(out.collect(), key=lambda w: (w.conv_id, w.first_turn))


def _tokens(text):
    return len(packing.encoder(packing.rank_file())(text)) // 4 + EXTRA


@pytest.mark.parametrize("stretch", [chat_windows.STRETCH, 3 * BUDGET])
def test_windows_are_filled_turn_by_turn(spark, monkeypatch, stretch):
    """The same windows as a plain loop over each conversation."""
    monkeypatch.setattr(chat_windows, "STRETCH", stretch)
    rng = random.Random(1)
    rows = [(c, i, "system" if i == 0 and c % 2 else ("user", "assistant")[i % 2], " ".join(["word"] * rng.choice((3, 60, 200, 700, 1900, 2500 if c == 3 else 9))))
            for c in range(4) for i in range(90)]
    got = [(w.conv_id, w.first_turn, w.repeated) for w in _windows(spark, rows)]
    expected = []
    for c in range(4):
        sizes, before, window, part, room = [_tokens(r[3]) for r in rows if r[0] == c], 0, [], -1, 0
        for i, size in enumerate(sizes):
            if before // stretch != part or sum(sizes[j] for j in window) + size > room:
                history = []
                while window and sum(sizes[j] for j in window[-len(history) - 1:]) <= HISTORY and len(history) < len(window) and not (window[-len(history) - 1] == 0 and c % 2):
                    history.append(window[-len(history) - 1])
                reserved = sum(sizes[j] for j in history) if before // stretch == part else HISTORY if i else 0
                fits = reserved + size <= BUDGET
                room, window, part = BUDGET - reserved * fits, [], before // stretch
                expected.append((c, i, len(history) * fits + (c % 2 and i > 0)))
            window.append(i)
            before += size
    assert got == expected


def test_ordinary_turns_fill_the_budget(spark):
    rng = random.Random(2)
    rows = [(1, i, ("user", "assistant")[i % 2], " ".join(["word"] * rng.randint(5, 400))) for i in range(400)]
    windows = _windows(spark, rows)
    sizes = [sum(_tokens(text) for _, text in chat_windows.read_turns(w.formatted)) for w in windows]
    assert max(sizes) <= BUDGET and sum(sizes[:-1]) / len(sizes[:-1]) > 0.8 * BUDGET
