"""Models find structure planted in made-up weekly voting; ad hoc SQL sees the tables."""

import datetime as dt
import random
from tallyforge.plans import jobs
from tallyforge.sources.tables import read_table


def _votes(spark, weeks: int, per_week, type_of):
    # Made-up votes: Monday-start weeks from 2021-01-04, a daily spread inside each week.
    rnd = random.Random(3)
    rows, vid = [], 1
    start = dt.datetime(2021, 1, 4)
    for w in range(weeks):
        for _ in range(per_week(w)):
            day = start + dt.timedelta(days=7 * w + rnd.randrange(7))
            rows.append((vid, 1, type_of(w, rnd), day, None, None))
            vid += 1
    return spark.createDataFrame(rows, "Id bigint, PostId bigint, VoteTypeId bigint, "
                                       "CreationDate timestamp_ntz, UserId bigint, "
                                       "BountyAmount decimal(18,3)")


def test_adhoc_sql_sees_votes_audit_and_view(spark, sf_small):
    n = jobs.adhoc_sql(spark, sf_small, "SELECT count(*) AS n FROM blog_analysis.votes").first()["n"]
    assert n == read_table(spark, sf_small, "vote_history").count()
    weeks = jobs.adhoc_sql(spark, sf_small, "SELECT * FROM blog_analysis.outlier_weeks").collect()
    assert [tuple(r) for r in weeks] == [tuple(r) for r in jobs.outlier_weeks(spark, sf_small).collect()]
    raw = jobs.adhoc_sql(spark, sf_small, "SELECT count(*) AS n FROM blog_analysis.staging_votes_load")
    assert raw.first()["n"] == jobs.jsonl_scan(spark, sf_small).count()
    assert jobs.adhoc_sql(spark, sf_small).count() == len(weeks)
