"""The command-line entry: listing queries and rejecting unknown ones without starting Spark."""

from rowmill.__main__ import RUNNABLE, main


def test_list_names_every_plan_query(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "text.top_words" in names and "traffic.traffic_totals_job" in names
    assert len(names) == len(RUNNABLE)


def test_unknown_query_fails(capsys):
    assert main(["text.no_such_query", "/nowhere"]) == 2
    assert "unknown query" in capsys.readouterr().err
