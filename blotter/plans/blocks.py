"""Blocks: one name for each however its address is typed, and how soon a block is hit again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.columns import category_key, day, has_location, in_span
from blotter.operators.graph import component_links
from blotter.operators.versions import CURRENT_REPORTS_SQL
from blotter.plans.seasonality import SPAN_END, SPAN_START
from blotter.session import materialize

LEAST_LETTERS = 5  # shorter words, such as directions and street types, must agree


def clean_text(col: str | Column) -> Column:
    """Upper-case text with one space for each run of white space and none at the ends."""
    return F.upper(F.trim(F.regexp_replace(col, r"\s+", " ")))


def misspelt_pairs(forms: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """Pairs ``src, dst`` of the addresses ``form`` that differ by one slip in one word.

    A slip inserts, removes or replaces a character or swaps two neighbours;
    both words have ``least`` characters or more and no digit. Each word is
    looked up by what is left of it without one character, together with the
    rest of the address, so only addresses that nearly agree ever meet, however
    many blocks a street or a house number has. What was left out, and where,
    tells a slip from two different ones.
    """
    words = forms.select("form", F.split("form", " ").alias("words")).select("form", "words", F.posexplode("words").alias("at", "word"))
    words = words.where((F.length("word") >= least) & ~F.col("word").rlike("[0-9]"))
    others = F.transform("words", lambda word, i: F.when(i != F.col("at"), word).otherwise(""))
    cut = F.explode(F.sequence(F.lit(0), F.length("word")))  # 0: the whole word
    cuts = (words.select("form", "at", F.array_join(others, " ").alias("others"), "word", cut.alias("place"))
            .select("form", "at", "others", "place",
                    F.when(F.col("place") == 0, F.col("word")).otherwise(
                        F.concat(F.substr("word", F.lit(1), F.col("place") - 1), F.substr("word", F.col("place") + 1))).alias("rest"),
                    F.when(F.col("place") > 0, F.substr("word", "place", F.lit(1))).alias("char")))
    a, b = cuts.alias("a"), cuts.alias("b")
    one_longer = (F.col("a.place") == 0) | (F.col("b.place") == 0)
    replaced = F.col("a.place") == F.col("b.place")
    swapped = (F.abs(F.col("a.place") - F.col("b.place")) == 1) & (F.col("a.char") == F.col("b.char"))
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("at", "others", "rest")]
    return (a.join(b, same[0] & same[1] & same[2] & (F.col("a.form") < F.col("b.form")) & (one_longer | replaced | swapped))
            .select(F.col("a.form").alias("src"), F.col("b.form").alias("dst")).distinct())


def block_spellings(incidents: DataFrame) -> DataFrame:
    """A lookup table from every stored location to its block's name: ``location, block, n, block_n``.

    Spellings that differ in case or spacing, or by one slip in a longer word,
    are one block, also through others. It is named by its most frequent clean
    spelling (ties: the first in byte order). ``n`` counts the reports with the
    stored location, ``block_n`` those of the whole block. Blank locations are left out.
    """
    stored = materialize(incidents.groupBy("location").agg(F.count(F.lit(1)).alias("n"))
                         .withColumn("form", clean_text("location")).where(F.col("form") != ""), "locations")
    forms = materialize(stored.groupBy("form").agg(F.sum("n").alias("form_n")), "forms")
    groups = component_links(misspelt_pairs(forms)).withColumnRenamed("id", "form")
    grouped = materialize(forms.join(groups, "form", "left").withColumn("component", F.coalesce("component", "form")), "blocks")
    names = grouped.groupBy("component").agg(F.min(F.struct(-F.col("form_n"), "form")).alias("first"), F.sum("form_n").alias("block_n"))
    blocks = grouped.join(names, "component").select("form", F.col("first.form").alias("block"), "block_n")
    return stored.join(blocks, "form").select("location", "block", "n", "block_n")


_CUR = f"WITH RECURSIVE current AS ({CURRENT_REPORTS_SQL})"

BLOCK_SPELLINGS_SQL = rf"""{_CUR},
s AS (SELECT location, upper(trim(regexp_replace(location, '\s+', ' ', 'g'))) AS form, count(*) AS n FROM current
      WHERE location IS NOT NULL GROUP BY 1, 2 HAVING form <> ''),
f AS (SELECT form, sum(n) AS form_n, string_split(form, ' ') AS w FROM s GROUP BY form),
x AS (SELECT form, w, i, w[i] AS word, w[:i-1] AS head, w[i+1:] AS tail
      FROM (SELECT form, w, unnest(range(1, len(w) + 1)) AS i FROM f)
      WHERE length(word) >= 5 AND NOT regexp_matches(word, '[0-9]')),
e AS (SELECT a.form AS p, b.form AS q FROM x a JOIN x b USING (i, head, tail) WHERE damerau_levenshtein(a.word, b.word) = 1),
r AS (SELECT form, form AS reach FROM f UNION SELECT r.form, e.q FROM r JOIN e ON r.reach = e.p),
c AS (SELECT form, min(reach) AS component FROM r GROUP BY form),
b AS (SELECT component, first(form ORDER BY form_n DESC, form) AS block, sum(form_n)::BIGINT AS block_n
      FROM c JOIN f USING (form) GROUP BY component)
SELECT location, block, n::BIGINT AS n, block_n FROM s JOIN c USING (form) JOIN b USING (component)
"""


def time_to_next_incident(incidents: DataFrame, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """How soon a block is hit again by the same kind of offence: ``category, days, at_risk, repeats, not_hit``.

    Each incident waits for the next one of its category on its block. Those
    still waiting when the span ends count as long as they were watched
    (censored), so recent incidents don't bias the curve. ``not_hit`` is the
    Kaplan-Meier estimate of the share not followed by another within ``days``.

    Incidents are first counted by block and day: all but a day's last one wait
    0 days. A block thus has one row per day at most, however busy it is, and
    the curve itself is built from one row per category and length.
    """
    daily = (incidents.where(in_span("occurred_at", start, end) & has_location() & F.col("category").isNotNull())
             .groupBy(category_key().alias("category"), "location", F.to_date("occurred_at").alias("on"))
             .agg(F.count(F.lit(1)).alias("n")))
    later = F.lead("on").over(Window.partitionBy("category", "location").orderBy("on"))
    last_day = F.date_sub(day(end), 1)
    one = F.lit(1).cast("long")
    waits = F.inline(F.array(
        F.struct(F.lit(0).alias("days"), (F.col("n") - 1).alias("repeats"), F.lit(0).cast("long").alias("censored")),
        F.struct(F.date_diff(F.coalesce("later", last_day), "on").alias("days"), F.when(F.col("later").isNotNull(), one).otherwise(0).alias("repeats"),
                 F.when(F.col("later").isNull(), one).otherwise(0).alias("censored"))))
    lengths = (daily.withColumn("later", later).select("category", waits)
               .groupBy("category", "days").agg(F.sum("repeats").alias("repeats"), F.sum("censored").alias("censored")))
    longer = Window.partitionBy("category").orderBy(F.col("days").desc())
    at_risk = lengths.select("category", "days", "repeats", F.sum(F.col("repeats") + F.col("censored")).over(longer).alias("at_risk")).where("repeats > 0")
    up_to = Window.partitionBy("category").orderBy("days")
    # Nobody is left after a length at which all at risk were hit, so only the last factor can be zero.
    survival = F.when(F.col("repeats") == F.col("at_risk"), 0.0).otherwise(
        F.exp(F.sum(F.when(F.col("repeats") < F.col("at_risk"), F.log1p(-F.col("repeats") / F.col("at_risk")))).over(up_to)))
    return at_risk.select("category", "days", "at_risk", "repeats", survival.alias("not_hit"))


TIME_TO_NEXT_INCIDENT_SQL = f"""{_CUR},
i AS (SELECT upper(trim(category)) AS category, location, occurred_at FROM current
      WHERE occurred_at >= TIMESTAMP '2001-01-01' AND occurred_at < TIMESTAMP '2015-06-01'
        AND location IS NOT NULL AND location <> '' AND category IS NOT NULL),
g AS (SELECT category, CAST(occurred_at AS DATE) AS on_day,
             CAST(lead(occurred_at) OVER (PARTITION BY category, location ORDER BY occurred_at) AS DATE) AS next_day FROM i),
w AS (SELECT category, next_day IS NOT NULL AS hit, coalesce(next_day, DATE '2015-05-31') - on_day AS days FROM g),
l AS (SELECT category, days, count(*) AS n, count(*) FILTER (hit) AS repeats FROM w GROUP BY 1, 2),
r AS (SELECT *, sum(n) OVER (PARTITION BY category ORDER BY days DESC) AS at_risk FROM l)
SELECT category, CAST(days AS INTEGER) AS days, at_risk::BIGINT AS at_risk, repeats::BIGINT AS repeats,
       product(1 - repeats / at_risk) OVER (PARTITION BY category ORDER BY days) AS not_hit
FROM r WHERE repeats > 0
"""
