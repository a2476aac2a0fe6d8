"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest

from blotter.llm import spellings


def edits(a, b):
    """Edit distance by the usual table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_one_edit():
    draw = random.Random(1)
    words = ["".join(draw.choice("aab") for _ in range(draw.randint(0, 5))) for _ in range(120)]
    for a in words:
        for b in words:
            if 0 <= len(b) - len(a) <= 1:
                assert spellings.one_edit_apart(a, b) == (edits(a, b) == 1)


@pytest.mark.parametrize("most", [5, 20_000])
def test_variants_match_all_pairs(spark, most):
    draw = random.Random(7)
    seeds = ["".join(draw.choice("entiaxÉß") for _ in range(draw.randint(5, 7))) for _ in range(60)]
    texts = [" ".join([w.upper() if w.isascii() else w] * draw.randint(1, 9)) for w in seeds]
    for w in seeds:  # made-up slips of one letter
        at = draw.randrange(len(w))
        texts.append("-".join([w[:at] + draw.choice(["", "e", "x" + w[at]]) + w[at + 1:]] * draw.randint(1, 9)))
    frame = spark.createDataFrame([(t, 0) for t in [*texts, None, "", "abc 12", "w" * 3000 + " " + "w" * 2999]], "text string, n int")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spellings.spelling_variants(frame, least_count=1, most=most).collect()}

    counts = {}
    for t in [*texts, "w" * 3000, "w" * 2999]:
        for w in t.replace("-", " ").split():
            w = w.lower() if w.isascii() else w
            counts[w] = counts.get(w, 0) + (len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n}
    near = {w: [o for o in counts if abs(len(o) - len(w)) < 2 and len(w) < 99 and edits(o, w) == 1] for w in counts}
    near["w" * 3000], near["w" * 2999] = ["w" * 2999], ["w" * 3000]
    best = {w: min(near[w], key=lambda o: (-counts[o], o), default=None) for w in counts}
    forms = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(forms[w]) if forms[w] else w

    assert got == {w: (forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}
    assert sum(f is not None for f in forms.values()) > 10


def test_no_words(spark):
    assert spellings.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_spark_counts_words_itself(spark):
    # Made-up text. A Python step would hold a task's vocabulary in memory that Spark can't spill.
    counts = spellings.word_counts(spark.createDataFrame([("Maison maison ÉCOLE École, table9table MAISON",), (None,)], "text string"), least_count=2)
    assert {tuple(r) for r in counts.collect()} == {("maison", 3), ("École", 2), ("table", 2)}
    assert "Pandas" not in counts._jdf.queryExecution().executedPlan().toString()
