"""Group spelling variants: words one letter apart, and the frequent form that each of them stands for.

The vocabulary is arranged as a trie by letter counts. Letters fall into
groups; the first level branches by how many letters of the first group a word
has, the next by the second group, and so on to the leaves, which hold the words
that have all counts alike. One inserted, deleted or replaced letter changes the
counts by at most one surplus and one deficit, so a depth-first search that may
spend one of each reaches every word in question; the words at the leaves are
then verified.

The trie is spread over the cluster by its top levels. Each subtree is searched
by one task, which gets the words of the subtree and those that may enter it
after spending part of their budget above. The number of top levels follows the
vocabulary, so that subtrees stay small however large it grows.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import materialize

LEAST_LETTERS = 5
LEAST_COUNT = 3
DOMINANCE = 2  # a word's form occurs at least so many times as often as the word
SUBTREE_WORDS = 20_000
# One trie level for each; letters that stand in none form the last level.
LETTER_GROUPS = ["e", "n", "t", "i", "a", "o", "r", "s", "h", "u", "l", "dc", "mgp", "bfvwy", "éèêëäöüßçñóíáàâ"]
LEVELS = len(LETTER_GROUPS) + 1
LETTERS = "A-Za-zÀ-ÿ"


def word_counts(texts: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: runs of Latin letters in ``text``, A-Z lower-cased, that are long and frequent enough.

    Spark finds and counts the words itself, so that a vocabulary too large for memory spills.
    """
    runs = texts.select(F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0))).alias("run"))
    plain = F.octet_length("run") == F.length("run")  # without accents ``lower``, which is faster, does the same
    word = F.when(plain, F.lower("run")).otherwise(F.translate("run", ascii_uppercase, ascii_lowercase))
    return runs.groupBy(word.alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def letter_counts(word: Column) -> Column:
    """How many letters of each group a word has, the last entry being all others."""
    counts = [F.length(word) - F.length(F.translate(word, letters, "")) for letters in LETTER_GROUPS]
    return F.array(*counts, F.length(F.translate(word, "".join(LETTER_GROUPS), "")))


def top_levels(words: DataFrame, most: int = SUBTREE_WORDS) -> int:
    """The fewest top levels whose subtrees hold at most ``most`` words each (all but the last if none do)."""
    tops = words.select(F.explode(F.array(*[F.slice("counts", 1, level) for level in range(1, LEVELS)])).alias("top"))
    sizes = tops.groupBy("top").count().groupBy(F.size("top").alias("level")).agg(F.max("count").alias("largest"))
    return sizes.agg(F.min(F.when(F.col("largest") <= most, F.col("level")))).first()[0] or LEVELS - 1


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one replaced letter, or one inserted into ``a``, makes ``a`` into ``b``."""
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and a[at + (len(a) == len(b)):] == b[at + 1:]


class Leaf:
    """Words with the same letter counts and so of the same length, found by their first and by their second half."""

    def __init__(self):
        self.halves: dict[tuple[bool, str], list[tuple[str, int]]] = defaultdict(list)

    def add(self, word: str, n: int) -> None:
        half = len(word) // 2
        self.size = len(word)
        self.halves[True, word[:half]].append((word, n))
        self.halves[False, word[half:]].append((word, n))

    def near(self, word: str) -> set[tuple[str, int]]:
        """The leaf's words that ``word`` becomes by one edit: one of their halves stands in it unchanged."""
        half = self.size // 2
        likely = {*self.halves.get((True, word[:half]), ()), *self.halves.get((False, word[half - (self.size - len(word)):]), ())}
        return {(other, n) for other, n in likely if one_edit_apart(word, other)}


class Trie:
    """The words of one subtree, branching by their remaining letter counts."""

    def __init__(self):
        self.root: dict = {}

    def add(self, counts: tuple[int, ...], word: str, n: int) -> None:
        node = self.root
        for count in counts[:-1]:
            node = node.setdefault(count, {})
        if counts[-1] not in node:
            node[counts[-1]] = Leaf()
        node[counts[-1]].add(word, n)

    def search(self, counts: tuple[int, ...], surplus: int, deficit: int) -> list[tuple[Leaf, bool]]:
        """The leaves in reach, each with whether it has the very counts searched for.

        ``surplus`` letters more in one group may be spent, then ``deficit`` less in a
        later one. A deficit before a surplus is the same pair of words seen from the other side.
        """
        leaves, stack = [], [(self.root, 0, surplus, deficit)]
        while stack:
            node, level, more, less = stack.pop()
            if level == len(counts):
                leaves.append((node, bool(more)))
                continue
            n = counts[level]
            if n in node:
                stack.append((node[n], level + 1, more, less))
            if more and n + 1 in node:
                stack.append((node[n + 1], level + 1, 0, less))
            if less and not more and n - 1 in node:
                stack.append((node[n - 1], level + 1, 0, 0))
        return leaves


def search_subtree(pdf: pd.DataFrame) -> pd.DataFrame:
    """Near words within one subtree, summed up for each word that has any."""
    trie, visitors, found = Trie(), defaultdict(list), {}
    for word, n, rest, surplus, deficit in zip(pdf["word"], pdf["n"].tolist(), pdf["rest"], pdf["surplus"].tolist(), pdf["deficit"].tolist()):
        counts = tuple(rest.tolist())
        visitors[counts, surplus, deficit].append((word, n))
        if surplus:  # nothing spent on the way: the word lives here
            trie.add(counts, word, n)

    def note(word: str, near: str, n: int) -> None:
        seen, most, best = found.get(word, (0, 0, ""))
        found[word] = (seen + 1, *min((most, best), (-n, near)))

    for budget, words in visitors.items():
        for leaf, own in trie.search(*budget):
            for word, n in words:
                for near, m in leaf.near(word):
                    if not own or word < near:  # within a leaf each pair meets twice
                        note(word, near, m)
                        note(near, word, n)
    return pd.DataFrame([(word, seen, -most, best) for word, (seen, most, best) in found.items()], columns=["word", "n_near", "near_n", "near"])


def near_words(words: DataFrame, most: int = SUBTREE_WORDS) -> DataFrame:
    """``word, n_near, near_n, near`` for the words of ``words`` (``word, n``; none twice) that have near words.

    ``n_near`` counts the words one edit apart; ``near`` is the most frequent of
    them (ties: the first in code-point order) and ``near_n`` its ``n``.
    """
    counted = materialize(words.select("word", "n", letter_counts(F.col("word")).alias("counts")), "vocabulary")
    top = top_levels(counted, most)
    own = F.slice("counts", 1, top)

    def entry(more: int | None = None, less: int | None = None) -> Column:
        """The subtree reached with one letter more and one less at these levels, and the budget left."""
        change = F.array(*[F.lit((i == more) - (i == less)) for i in range(top)])
        return F.struct(F.zip_with(own, change, lambda a, b: a + b).alias("subtree"),
                        F.lit(int(more is None)).alias("surplus"), F.lit(int(less is None)).alias("deficit"))

    entries = [entry(), *map(entry, range(top)), *(entry(*pair) for pair in combinations(range(top), 2))]
    visits = (counted.select("word", "n", F.slice("counts", top + 1, LEVELS).alias("rest"), F.explode(F.array(*entries)).alias("entry"))
              .select("word", "n", "rest", "entry.*").where(~F.exists("subtree", lambda count: count < 0)))
    found = visits.groupBy("subtree").applyInPandas(search_subtree, "word string, n_near long, near_n long, near string")
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
            .select("word", "n_near", (-F.col("best.col1")).alias("near_n"), "best.near"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the links of ``forms`` (``word, form``; no circles) end.

    Each round doubles the stretch that a word looks ahead.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not roots.where("moved").isEmpty():
        ahead = roots.select(F.col("word").alias("at"), F.col("root").alias("next"))
        roots = materialize(roots.join(ahead, F.col("root") == F.col("at"), "left")
                            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return roots.select("word", "root")


def spelling_variants(texts: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                      most: int = SUBTREE_WORDS) -> DataFrame:
    """One row per word of ``texts`` (``text``; other columns are ignored): ``word, form, root, n, n_near, form_n``.

    ``form`` is the most frequent word one edit apart if it occurs at least
    ``DOMINANCE`` times as often, else null; ``root`` is where the forms lead in
    the end, the word itself without a form. Null and empty texts hold no words;
    each repeated row counts.
    """
    words = materialize(word_counts(texts, least_letters, least_count), "words")
    is_form = F.col("near_n") >= DOMINANCE * F.col("n")
    linked = materialize(words.join(near_words(words, most), "word", "left")
                         .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                 F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")), "near-words")
    roots = follow_forms(linked.where("form is not null"))
    return linked.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
