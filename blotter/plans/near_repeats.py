"""Do offences of a kind cluster? Pairs close in place and time against the number expected by chance.

Pairs are counted, never listed: incidents are reduced to counts per day, and
a window over each place's days adds up how many others fall in each of the
following weeks. A place has at most one row a day, however busy it is, and a
beat one more for each neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.columns import category_key, has_location, in_span, is_beat
from blotter.operators.versions import CURRENT_REPORTS_SQL
from blotter.plans.seasonality import SPAN_END, SPAN_START

WEEKS = 4


def _count_pairs(days: DataFrame, place: list[str], **kinds: tuple[str, str]) -> DataFrame:
    """Pairs of each category within a place: for each kind, ``<kind>_0`` .. by whole weeks apart and ``<kind>_any`` at any time.

    A kind names the two count columns of ``days`` that a pair takes its incidents
    from; with the same one twice, a pair is two incidents of it. The first column
    is filled in one row for each ``place`` and day, the second may be spread over several.
    """
    later = Window.partitionBy(*place).orderBy(F.unix_date("day"))
    always = later.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def pairs(left: str, right: str, week: int) -> Column:
        # the same day is counted apart, so week 0 looks at the next six days
        frame = later.rangeBetween(max(7 * week, 1), 7 * week + 6)

        def following(here: str, there: str) -> Column:
            return F.col(here) * F.coalesce(F.sum(there).over(frame), F.lit(0))

        if left == right:
            same_day = F.col(left) * (F.col(left) - 1) / 2
            total = following(left, left)
        else:
            same_day = F.col(left) * F.sum(right).over(later.rangeBetween(0, 0))
            total = following(left, right) + following(right, left)
        return total + same_day.cast("bigint") if week == 0 else total

    def pairs_at_any_time(left: str, right: str) -> Column:
        others = F.sum(right).over(always).cast("double")
        return F.col(left) * (others - 1) / 2 if left == right else F.col(left) * others

    columns = {f"{kind}_{w}": pairs(*counts, w) for kind, counts in kinds.items() for w in range(WEEKS)}
    columns |= {f"{kind}_any": pairs_at_any_time(*counts) for kind, counts in kinds.items()}
    return (days.select("category", *[c.alias(name) for name, c in columns.items()])
            .groupBy("category").agg(*[F.sum(name).alias(name) for name in columns]))


def _with_neighbours(beat_days: DataFrame, edges: DataFrame) -> DataFrame:
    """Each beat's own days, with count ``n``, and those of its neighbours, with count ``beside``: ``category, area, day, n, beside``.

    The pairs across a beat's borders are its incidents with those of all its
    neighbours together, so no border needs a copy of both sides. A border counts
    at its smaller beat only.
    """
    a, b = F.least("area_a", "area_b").alias("a"), F.greatest("area_a", "area_b").alias("b")
    borders = edges.where(F.col("area_a") != F.col("area_b")).select(a, b).distinct()
    none = F.lit(0).cast("bigint")
    own = beat_days.select("category", "area", "day", "n", none.alias("beside"))
    neighbours = (beat_days.join(borders, F.col("area") == F.col("b"))
                  .select("category", F.col("a").alias("area"), "day", none.alias("n"), F.col("n").alias("beside")))
    return own.unionByName(neighbours)


def near_repeat_offences(incidents: DataFrame, edges: DataFrame, start: str = SPAN_START,
                         end: str = SPAN_END) -> DataFrame:
    """Near pairs per category, nearness and weeks apart, with the number expected by chance.

    ``near`` is ``block`` (same beat and location), ``beat`` (same beat, another
    location) or ``border`` (bordering beats). If place and time had nothing to do
    with each other, the share of near pairs that are so many weeks apart would be
    that of all the category's pairs: ``expected`` is the number this gives, and
    ``ratio`` above 1 means that offences cluster.
    """
    category = category_key().alias("category")
    rows = incidents.where(is_beat("area") & has_location() & F.col("category").isNotNull()
                           & in_span("occurred_at", start, end))
    block_days = (rows.groupBy(category, "area", "location", F.to_date("occurred_at").alias("day"))
                  .agg(F.count(F.lit(1)).alias("n")))
    beat_days = block_days.groupBy("category", "area", "day").agg(F.sum("n").alias("n"))
    city_days = beat_days.groupBy("category", "day").agg(F.sum("n").alias("n"))

    counts = (_count_pairs(block_days, ["category", "area", "location"], block=("n", "n"))
              .join(_count_pairs(_with_neighbours(beat_days, edges), ["category", "area"],
                                 area=("n", "n"), border=("n", "beside")), "category")
              .join(_count_pairs(city_days, ["category"], city=("n", "n")), "category"))

    def near_pairs(near: str, when: int | str) -> Column:
        return F.col(f"area_{when}") - F.col(f"block_{when}") if near == "beat" else F.col(f"{near}_{when}")

    cells = F.inline(F.array(*[
        F.struct(F.lit(near).alias("near"), F.lit(week).alias("weeks_apart"), near_pairs(near, week).alias("pairs"),
                 near_pairs(near, "any").alias("p"), F.col(f"city_{week}").alias("t"))
        for near in ("block", "beat", "border") for week in range(WEEKS)]))
    expected = F.col("p") * F.col("t") / F.col("city_any")
    return (counts.select("category", "city_any", cells).where("pairs > 0")
            .select("category", "near", "weeks_apart", "pairs", expected.alias("expected"),
                    (F.col("pairs") / expected).alias("ratio")))


# Lists every pair, so it only suits small tables.
NEAR_REPEAT_OFFENCES_SQL = f"""WITH current AS ({CURRENT_REPORTS_SQL}),
r AS (SELECT report_id, upper(trim(category)) AS category, area, location, CAST(occurred_at AS DATE) AS day
      FROM current WHERE regexp_matches(area, '^[0-9]{{4}}$') AND location <> '' AND category IS NOT NULL
        AND occurred_at >= TIMESTAMP '2001-01-01' AND occurred_at < TIMESTAMP '2015-06-01'),
e AS (SELECT area_a AS a, area_b AS b FROM area_edges UNION SELECT area_b, area_a FROM area_edges),
p AS (SELECT x.category, abs(x.day - y.day) // 7 AS weeks_apart,
             CASE WHEN x.area = y.area AND x.location = y.location THEN 'block' WHEN x.area = y.area THEN 'beat'
                  WHEN e.a IS NOT NULL THEN 'border' END AS near
      FROM r x JOIN r y ON x.category = y.category AND x.report_id < y.report_id
      LEFT JOIN e ON e.a = x.area AND e.b = y.area),
g AS (SELECT category, near, weeks_apart, count(*) AS pairs FROM p GROUP BY ALL),
m AS (SELECT *, sum(pairs) OVER (PARTITION BY category, near) * sum(pairs) OVER (PARTITION BY category, weeks_apart)
                / sum(pairs) OVER (PARTITION BY category) AS expected FROM g)
SELECT category, near, weeks_apart::INTEGER AS weeks_apart, pairs::BIGINT AS pairs, expected::DOUBLE AS expected,
       pairs / expected AS ratio
FROM m WHERE near IS NOT NULL AND weeks_apart <= 3
"""
