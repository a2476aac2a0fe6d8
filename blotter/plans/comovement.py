"""Which beats move together: monthly panels, complete beats, correlations, groups.

Monthly counts per beat since 2011 (53 months by default) are the input.
A beat is *complete* when every month has at least one report; only complete
beats get a count vector, and correlations are computed between those
vectors (see ``operators.correlation``). Groups and border regions are
connected components (``operators.graph``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators import correlation, graph, panels
from blotter.operators.versions import CURRENT_REPORTS_SQL

START = panels.MONTHS_START
END = panels.MONTHS_END


def monthly_area_panel(incidents: DataFrame) -> DataFrame:
    """Reports per beat and month over all dates: ``area, month, n``."""
    return panels.monthly_panel(incidents)


def complete_monthly_areas(incidents: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """Beats with a report in every month of ``[start, end)``: ``area, months, n``."""
    months = panels.months_in(start, end)
    return panels.complete_monthly(panels.monthly_panel(incidents, start, end), months)


def area_slot_index(incidents: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """Complete beats numbered 0.. in byte order: ``area, slot``."""
    return panels.area_vectors(incidents, start, end).select("area", "slot")


def month_vectors(incidents: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """One count vector per month over the complete beats, in slot order."""
    return panels.month_vectors(panels.area_vectors(incidents, start, end), start)


def all_pair_correlations(incidents: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """Pearson r of monthly counts for every pair of complete beats (``area_a < area_b``)."""
    return correlation.all_pairs(panels.area_vectors(incidents, start, end))


def _with_months(top: DataFrame, start: str, end: str) -> DataFrame:
    months = panels.months_in(start, end)
    return top.select("area_a", "area_b", F.lit(months).cast("int").alias("months"), "r")


def correlated_areas(incidents: DataFrame, start: str = START, end: str = END, k: int = 1) -> DataFrame:
    """The most positively correlated pair(s) of complete beats."""
    return _with_months(correlation.top_pairs(all_pair_correlations(incidents, start, end), k),
                        start, end)


def correlated_adjacent_areas(incidents: DataFrame, edges: DataFrame, start: str = START,
                              end: str = END, k: int = 1) -> DataFrame:
    """The most positively correlated pair(s) of complete beats that share a border."""
    scored = correlation.edge_pairs(panels.area_vectors(incidents, start, end), edges)
    return _with_months(correlation.top_pairs(scored, k), start, end)


def correlation_neighbors(incidents: DataFrame, k: int = 3, start: str = START,
                          end: str = END) -> DataFrame:
    """Each complete beat's ``k`` most correlated other beats."""
    return correlation.neighbors(all_pair_correlations(incidents, start, end), k)


def co_moving_area_groups(incidents: DataFrame, threshold: float = 0.8, start: str = START,
                          end: str = END) -> DataFrame:
    """Groups of beats linked by ``r >= threshold``: ``area, grp, size`` (linked beats only)."""
    links = (all_pair_correlations(incidents, start, end)
             .where(F.col("r") >= threshold)
             .select(F.col("area_a").alias("src"), F.col("area_b").alias("dst")))
    others = graph.component_links(links)  # every linked beat but the smallest of each group
    smallest = others.select(F.col("component").alias("id"), "component").distinct()
    labels = graph.component_sizes(others.unionByName(smallest))
    return labels.select(F.col("id").alias("area"), F.col("component").alias("grp"), "size")


def adjacency_components(edges: DataFrame, areas: DataFrame) -> DataFrame:
    """Connected regions of the border map: ``area, component, size`` for every beat."""
    links = edges.select(F.col("area_a").alias("src"), F.col("area_b").alias("dst"))
    labels = graph.component_sizes(
        graph.connected_components(areas.select(F.col("area").alias("id")), links))
    return labels.select(F.col("id").alias("area"), "component", "size")


def monthly_area_grid(incidents: DataFrame, areas: DataFrame, start: str = START,
                      end: str = END) -> DataFrame:
    """Every beat by every month of the span with zero-filled counts."""
    return panels.monthly_grid(incidents, areas, start, end)


_CUR = f"WITH current AS ({CURRENT_REPORTS_SQL})"
_BEAT = "regexp_matches(area, '^[0-9]{4}$')"
_PANEL = f"""{_CUR},
p AS (SELECT area, CAST(date_trunc('month', occurred_at) AS DATE) AS month, count(*) AS n FROM current
      WHERE {_BEAT} AND occurred_at >= TIMESTAMP '2011-01-01' AND occurred_at < TIMESTAMP '2015-06-01'
      GROUP BY 1, 2),
c AS (SELECT area, sum(n) AS n FROM p GROUP BY area HAVING count(*) = 53),
pc AS (SELECT p.* FROM p JOIN c USING (area))"""
_PAIRS = f"""{_PANEL},
s AS (SELECT area, sum(n) AS sx, sum(n * n) AS sxx FROM pc GROUP BY area),
x AS (SELECT a.area AS area_a, b.area AS area_b, sum(a.n * b.n) AS sxy
      FROM pc a JOIN pc b ON a.month = b.month AND a.area < b.area GROUP BY 1, 2),
pairs AS (SELECT area_a, area_b,
  CASE WHEN 53 * sa.sxx - sa.sx * sa.sx > 0 AND 53 * sb.sxx - sb.sx * sb.sx > 0
       THEN (53 * sxy - sa.sx * sb.sx) / sqrt(CAST(53 * sa.sxx - sa.sx * sa.sx AS DOUBLE)
                                              * CAST(53 * sb.sxx - sb.sx * sb.sx AS DOUBLE)) END AS r
  FROM x JOIN s sa ON sa.area = x.area_a JOIN s sb ON sb.area = x.area_b)"""

MONTHLY_AREA_PANEL_SQL = f"""{_CUR}
SELECT area, CAST(date_trunc('month', occurred_at) AS DATE) AS month, count(*)::BIGINT AS n FROM current
WHERE {_BEAT} AND occurred_at IS NOT NULL GROUP BY 1, 2
"""

COMPLETE_MONTHLY_AREAS_SQL = f"""{_PANEL}
SELECT area, 53 AS months, n::BIGINT AS n FROM c
"""

AREA_SLOT_INDEX_SQL = f"""{_PANEL}
SELECT area, CAST(row_number() OVER (ORDER BY area) - 1 AS INTEGER) AS slot FROM c
"""

MONTH_VECTORS_SQL = f"""{_PANEL}
SELECT month, list(n::BIGINT ORDER BY area) AS counts FROM pc GROUP BY month
"""

ALL_PAIR_CORRELATIONS_SQL = f"""{_PAIRS}
SELECT area_a, area_b, r FROM pairs
"""

CORRELATED_AREAS_SQL = f"""{_PAIRS}
SELECT area_a, area_b, 53 AS months, r FROM pairs WHERE r > 0 ORDER BY r DESC, area_a, area_b LIMIT 1
"""

CORRELATED_ADJACENT_AREAS_SQL = f"""{_PAIRS},
e AS (SELECT DISTINCT least(area_a, area_b) AS area_a, greatest(area_a, area_b) AS area_b
      FROM area_edges WHERE area_a <> area_b)
SELECT area_a, area_b, 53 AS months, r FROM pairs JOIN e USING (area_a, area_b)
WHERE r > 0 ORDER BY r DESC, area_a, area_b LIMIT 1
"""

CORRELATION_NEIGHBORS_SQL = f"""{_PAIRS},
both_ways AS (SELECT area_a AS area, area_b AS partner, r FROM pairs WHERE r IS NOT NULL
              UNION ALL SELECT area_b, area_a, r FROM pairs WHERE r IS NOT NULL)
SELECT area, rank, partner, r FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY area ORDER BY r DESC, partner) AS INTEGER) AS rank
  FROM both_ways) WHERE rank <= 3
"""

CO_MOVING_AREA_GROUPS_SQL = f"""WITH RECURSIVE {_PAIRS[len('WITH '):]},
links AS (SELECT area_a AS a, area_b AS b FROM pairs WHERE r >= 0.8
          UNION SELECT area_b, area_a FROM pairs WHERE r >= 0.8),
reach(area, other) AS (SELECT a, a FROM links UNION SELECT reach.area, links.b FROM reach
                       JOIN links ON links.a = reach.other)
SELECT area, min(other) AS grp, count(DISTINCT other)::BIGINT AS size FROM reach GROUP BY area
"""

ADJACENCY_COMPONENTS_SQL = """WITH RECURSIVE
links AS (SELECT area_a AS a, area_b AS b FROM area_edges
          WHERE area_a <> area_b AND area_a IN (SELECT area FROM areas) AND area_b IN (SELECT area FROM areas)
          UNION SELECT area_b, area_a FROM area_edges
          WHERE area_a <> area_b AND area_a IN (SELECT area FROM areas) AND area_b IN (SELECT area FROM areas)),
reach(area, other) AS (SELECT area, area FROM areas UNION SELECT reach.area, links.b FROM reach
                       JOIN links ON links.a = reach.other)
SELECT area, min(other) AS component, count(DISTINCT other)::BIGINT AS size FROM reach GROUP BY area
"""

MONTHLY_AREA_GRID_SQL = f"""{_CUR},
m AS (SELECT CAST(d AS DATE) AS month FROM generate_series(TIMESTAMP '2011-01-01', TIMESTAMP '2015-05-01',
      INTERVAL 1 MONTH) t(d)),
c AS (SELECT area, CAST(date_trunc('month', occurred_at) AS DATE) AS month, count(*) AS n FROM current
      WHERE occurred_at >= TIMESTAMP '2011-01-01' AND occurred_at < TIMESTAMP '2015-06-01' GROUP BY 1, 2)
SELECT a.area, m.month, coalesce(c.n, 0)::BIGINT AS n
FROM areas a CROSS JOIN m LEFT JOIN c ON c.area = a.area AND c.month = m.month
"""
