"""Ratings, runs and line-ups over made-up matches, against plain versions."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from matchday import schemas
from matchday.operators import lineups, ratings
from matchday.operators import matches as ops
from matchday.operators import player_impact as impact
from matchday.sources import tables

START = dt.datetime(2020, 8, 1, 15)


@pytest.fixture(scope="module")
def rows():
    """Invented seasons of nine teams, two of them linked to no other, with odd matches in between."""
    rng = random.Random(4)
    out = []
    for number in range(260):
        season = 2020 + number // 130
        home, away = rng.sample(range(1, 8), 2) if number % 13 else (8, 9)
        status, goals = "FT", (rng.randint(0, home % 5), rng.randint(0, away % 4))
        kickoff = START + dt.timedelta(days=number // 3 + 200 * (season - 2020))
        players = [(team, team * 10 + i, rng.choice([90, 90, 90, 20, 0, None]))
                   for team in (home, away) for i in range(6) if rng.random() < 0.8]
        players += players[:1] + [(home, None, 90), (99, 1, 90)]
        if number % 17 == 0:
            status, goals = "NS", (None, None)
        if number % 29 == 0:
            kickoff = None
        if number % 31 == 0:
            away = rng.choice([home, None])
        if number % 37 == 0:
            goals = (goals[0], None)
        out.append((number, START, number, 1 + number % 2, season, 1, kickoff, status,
                    (home, "H", goals[0]), (away, "A", goals[1]), players))
    return out


@pytest.fixture(scope="module")
def matches(spark, rows):
    return ops.current_matches(spark.createDataFrame(rows, schemas.MATCH_DOC)).cache()


def counted(rows, need_kickoff=False):
    for _, _, match_id, league, season, _, kickoff, status, home, away, _ in rows:
        if status == "FT" and None not in (home[2], away[2], home[0], away[0]) and home[0] != away[0]:
            if kickoff or not need_kickoff:
                yield match_id, league, season, kickoff, home, away


def test_strengths_follow_both_rules(matches, rows):
    got = {(r.league_id, r.season, r.team_id): r for r in ratings.team_strength(ops.counted_results(matches)).collect()}
    played = defaultdict(list)
    for _, league, season, _, home, away in counted(rows):
        for own, other in ((home, away), (away, home)):
            played[league, season, own[0]].append((own[2] - other[2], (league, season, other[0])))
    assert set(got) == set(played)
    for team, games in played.items():
        assert got[team].matches == len(games)
        mean = sum(margin + got[other].strength for margin, other in games) / len(games)
        assert got[team].strength == pytest.approx(mean, abs=1e-8)
    for league, season in {key[:2] for key in got}:
        for group in (range(1, 8), (8, 9)):
            assert sum(got[league, season, t].strength for t in group if (league, season, t) in got) == pytest.approx(0, abs=1e-7)


def test_impacts_solve_the_equations_of_all_matches(spark, matches, rows):
    games, minutes, played = [], Counter(), Counter()
    line_ups = {row[2]: row[10] for row in rows}
    for match_id, _, _, _, home, away in counted(rows):
        shares = Counter()
        for team, player, time in line_ups[match_id]:
            if player is not None and time and team in (home[0], away[0]):
                shares[player] += time / 90 if team == home[0] else -time / 90
                minutes[player] += time
        played.update(list(shares))
        games.append((home[2] - away[2], shares))
    ids = sorted(minutes)
    system = np.array([[1.0, *(shares[i] for i in ids)] for _, shares in games])
    penalty = np.diag([0.0] + [5.0] * len(ids))
    want = np.linalg.solve(system.T @ system + penalty, system.T @ np.array([margin for margin, _ in games]))[1:]
    got = {r.player_id: r for r in impact.player_impact(matches, penalty=5.0).collect()}
    assert sorted(got) == ids
    for player, value in zip(ids, want):
        assert (got[player].matches, got[player].minutes) == (played[player], minutes[player])
        assert got[player].impact == pytest.approx(value, abs=1e-7)


def test_runs_match_a_plain_walk_through_the_matches(matches, rows):
    games = defaultdict(list)
    for match_id, _, _, kickoff, home, away in counted(rows, need_kickoff=True):
        games[home[0]].append((kickoff, match_id, home[2] - away[2]))
        games[away[0]].append((kickoff, match_id, away[2] - home[2]))
    want = set()
    for team, played in games.items():
        played.sort()
        for kind, ends in (("unbeaten", -1), ("winless", 1)):
            for broken, run in itertools.groupby(played, key=lambda game: np.sign(game[2]) == ends):
                run = list(run)
                if not broken:
                    want.add((team, kind, run[0][1], run[-1][1], run[0][0], run[-1][0], len(run), run[-1] == played[-1]))
    got = ops.team_runs(matches).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_cores_match_a_search_of_all_groups(matches, rows):
    sides = defaultdict(list)
    for _, _, _, _, season, _, _, status, home, away, players in rows:
        for team in {home[0], away[0]} - {None} if status == "FT" else ():
            if side := {p for t, p, minutes in players if t == team and p is not None and minutes}:
                sides[season, team].append(side)
    want = set()
    for (season, team), held in sides.items():
        everyone = sorted(set().union(*held))
        common = {}
        for size in range(1, len(everyone) + 1):
            for group in itertools.combinations(everyone, size):
                together = sum(side.issuperset(group) for side in held)
                if 2 * together >= len(held):
                    common[frozenset(group)] = together
        for group, together in common.items():
            if len(group) > 1 and not any(group < other for other in common):
                want.add((season, team, tuple(sorted(group)), together, len(held)))
    got = lineups.core_lineups(matches).collect()
    assert {(r.season, r.team_id, tuple(r.players), r.together, r.lineups) for r in got} == want and len(got) == len(want)


def test_forecasts_know_only_earlier_matches(spark, rows, matches):
    before = {r.match_id: r for r in ratings.match_forecast(matches).collect()}
    latest = [r for r in rows if r[4] == 2021 and r[6] and r[7] in ("FT", "NS")]
    assert set(before) == {r[2] for r in latest}
    assert all(abs(r.home_win + r.draw + r.away_win - 1) < 1e-9 for r in before.values())
    middle = latest[len(latest) // 2][6]
    changed = [(*r[:8], (*r[8][:2], 9), (*r[9][:2], 0), r[10]) if r[6] and r[6] >= middle else r for r in rows]
    after = ratings.match_forecast(ops.current_matches(spark.createDataFrame(changed, schemas.MATCH_DOC))).collect()
    for r in after:
        if r.kickoff <= middle:
            assert r == before[r.match_id]
    assert any(r != before[r.match_id] for r in after)


def test_forecasts_beat_the_usual_shares(spark, data_root):
    matches = ops.current_matches(tables.match_docs(spark, f"{data_root}/sf0.1")).cache()
    done = matches.filter(ops.has_result()).select(
        "match_id", "season", "home.goals", matches["away.goals"].alias("conceded")).collect()
    outcome = {r.match_id: int(np.sign(r.conceded - r.goals)) + 1 for r in done}
    latest = max(r.season for r in done)
    shares = Counter(outcome[r.match_id] for r in done if r.season < latest)
    chances = {r.match_id: (r.home_win, r.draw, r.away_win) for r in ratings.match_forecast(matches).collect()}
    tested = [r.match_id for r in done if r.season == latest and r.match_id in chances]
    loss = -np.mean([math.log(chances[m][outcome[m]]) for m in tested])
    usual = -np.mean([math.log(shares[outcome[m]] / shares.total()) for m in tested])
    assert loss < usual - 0.05


def test_nothing_from_no_matches(spark):
    none = ops.current_matches(spark.createDataFrame([], schemas.MATCH_DOC))
    assert ratings.match_forecast(none).collect() == ratings.team_strength(ops.counted_results(none)).collect() == []
    assert ops.team_runs(none).collect() == lineups.core_lineups(none).collect() == impact.player_impact(none).collect() == []
