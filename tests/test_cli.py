"""The command line loads files, defines the outlier view and answers SQL."""

import datetime as dt

from tallyforge.cli import main

# Made-up votes: on five Wednesdays, so many each. Their mean is 5 a week, and all
# but 4, 5 and 6 are more than a fifth away from it.
VOTES = {dt.date(2023, 5, 3): 5, dt.date(2023, 5, 10): 6, dt.date(2023, 5, 17): 1,
         dt.date(2023, 5, 24): 9, dt.date(2023, 5, 31): 4}


def test_cli_round_trip(spark, capsys, tmp_path):
    days = [day for day, count in VOTES.items() for _ in range(count)]
    source, warehouse = tmp_path / "votes.jsonl", str(tmp_path / "warehouse")
    source.write_text("".join(
        f'{{"Id":"{i}","PostId":"8","VoteTypeId":"3","CreationDate":"{day}T00:00:00.000"}}\n'
        for i, day in enumerate(days, start=1)))
    for options in (["--range-width", "10"], []):
        assert main([*options, "ingest-data", "--warehouse", warehouse, str(source)]) == 0
    assert main(["fold-loads", "--warehouse", warehouse]) == 0
    assert len(list((tmp_path / "warehouse/votes").glob("part=*/id_range=*"))) == 3
    assert "25 rows" in capsys.readouterr().out

    assert main(["detect-outliers", "--warehouse", warehouse]) == 0
    rows = [[cell.strip() for cell in line.split("|")[1:-1]]
            for line in capsys.readouterr().out.splitlines() if line.startswith("|2023")]
    assert [row[2] for row in rows] == ["1", "9"]

    query = "SELECT Id, vote_row_verdict('x', '', 1).status AS verdict FROM {}.votes ORDER BY Id"
    for options, database in (([], "blog_analysis"), (["--database", "votes_copy"], "votes_copy")):
        assert main([*options, "run-query", "--warehouse", warehouse, query.format(database)]) == 0
        lines = capsys.readouterr().out.splitlines()
        assert lines[lines.index("Id\tverdict") + 1:] == [f"{i}\tFAILED" for i in range(1, 26)]
    assert main(["run-query", "--warehouse", warehouse, "--limit", "2", query.format("blog_analysis")]) == 0
    assert capsys.readouterr().out.count("FAILED") == 2
