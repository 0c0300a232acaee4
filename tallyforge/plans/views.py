"""SQL text of the stored views, written against the name of a votes table."""

from __future__ import annotations

# Outlier weeks: calendar year, week 0 for January 1-7 falling Thursday to
# Sunday (weekday() is 0 for Monday, so >= 3 is Thursday), else the ISO week;
# weeks outside 0.8-1.2 x the mean weekly count, earliest first.
OUTLIER_WEEKS_VIEW_SQL = """
WITH weekly AS (
  SELECT CAST(year(CreationDate) AS BIGINT) AS Year,
         CAST(CASE WHEN month(CreationDate) = 1 AND dayofmonth(CreationDate) <= 7
                        AND weekday(CreationDate) >= 3 THEN 0
                   ELSE weekofyear(CreationDate) END AS BIGINT) AS WeekNumber,
         COUNT(*) AS VoteCount
  FROM {votes}
  GROUP BY 1, 2
), banded AS (
  SELECT Year, WeekNumber, VoteCount, AVG(CAST(VoteCount AS DOUBLE)) OVER () AS mean_count
  FROM weekly
)
SELECT Year, WeekNumber, VoteCount
FROM banded
WHERE CAST(VoteCount AS DOUBLE) < 0.8D * mean_count
   OR CAST(VoteCount AS DOUBLE) > 1.2D * mean_count
ORDER BY Year, WeekNumber
"""


# Current votes: stored rows and then each load's rows, as far as no later load has
# replaced or deleted the rows of their Id. A load doesn't replace what it inserts itself.
MERGED_VOTES_SQL = """
WITH last_load AS (
  SELECT Id, max(load_seq) AS last_seq FROM {loads} AS replacing WHERE change <> 'insert' GROUP BY Id
)
SELECT {hint} {columns}
FROM {stored} AS stored LEFT ANTI JOIN last_load USING (Id)
UNION ALL
SELECT {hint} {columns}
FROM {loads} AS loaded LEFT JOIN last_load USING (Id)
WHERE change <> 'delete' AND load_seq >= coalesce(last_seq, 0)
"""


def merged_votes_sql(stored: str, loads: str, columns: list[str], broadcast: bool = True) -> str:
    """The current votes of the relations ``stored`` and ``loads`` (empty text: no loads).

    ``broadcast`` sends the loaded Ids to all tasks, so that ``stored`` isn't shuffled.
    """
    columns = ", ".join(columns)
    if not loads:
        return f"SELECT {columns} FROM {stored} AS stored"
    return MERGED_VOTES_SQL.format(stored=stored, loads=loads, columns=columns,
                                   hint="/*+ BROADCAST(last_load) */" if broadcast else "")


def outlier_weeks_view_sql(votes_ref: str) -> str:
    return OUTLIER_WEEKS_VIEW_SQL.format(votes=votes_ref)
