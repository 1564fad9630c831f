"""Small invented standings documents for the tests."""

from __future__ import annotations

import datetime as dt

from matchday import schemas


def side(played, win, draw, lose, gf, ga):
    return (played, win, draw, lose, (gf, ga))


def entry(rank, team_id, name, points, all_=None, home=None, away=None, form="WWD", goals_diff=None, group="G"):
    all_ = all_ or side(2, 1, 1, 0, 3, 1)
    home = home if home is not None else side(1, 1, 0, 0, 2, 0)
    away = away if away is not None else side(1, 0, 1, 0, 1, 1)
    if goals_diff is None and all_ and all_[4]:
        goals_diff = all_[4][0] - all_[4][1]
    return (rank, (team_id, name), points, goals_diff, group, form, None, None, all_, home, away, None)


def doc(fetch_id, when, league, season, groups, errors=(), response=True):
    resp = [((league, "L", "C", season, groups),)] if response else []
    return (
        fetch_id, when, "standings", (str(league), str(season)), list(errors), 1 if response else 0, resp,
    )


def frame(spark, docs):
    return spark.createDataFrame(docs, schemas.STANDINGS_DOC)


T0 = dt.datetime(2021, 9, 1, 12, 0)


def day(n):
    return T0 + dt.timedelta(days=n)
