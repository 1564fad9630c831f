"""Team ratings from match results: forecasts of single matches, and strength by season.

Both need a league's matches together, in order or as one system of equations, so each
group is worked on in one task. A group is one league, or one season of it; it grows with
the calendar and never with the number of leagues.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.operators.matches import LEAGUE_SEASON, has_result

# How far one result moves a rating (goals), and what is left of it in a new season.
STEP, CARRIED_OVER = 0.04, 0.9
# First guess of home win, draw and away win, on the scale of logarithms, and how they change with each goal of difference.
FIRST_WEIGHTS = np.array([[-0.8, 0.4], [-1.4, 0.0], [-1.2, -0.4]])
LEARNING_RATE = 0.02


def rate_and_forecast(matches: pd.DataFrame) -> pd.DataFrame:
    """Chances of each match of one league, from the matches that began before it.

    ``matches`` has match_id, season, kickoff, home_id, away_id, scored and conceded (of the home team, NaN
    without a result). Each team's rating follows its results; how ratings turn into
    chances is learned along the way.
    """
    ordered = matches.sort_values(["kickoff", "match_id"])
    weights, home_advantage, learned = FIRST_WEIGHTS.copy(), 0.3, 0
    ratings: dict[int, float] = {}
    seasons: dict[int, int] = {}
    chances = []
    for _, together in groupby(ordered.itertuples(index=False), key=lambda match: match.kickoff):
        # Matches that begin together don't know each other's results.
        results = []
        for match in together:
            for team in (match.home_id, match.away_id):
                if seasons.get(team) != match.season:
                    ratings[team], seasons[team] = ratings.get(team, 0.0) * CARRIED_OVER, match.season
            apart = ratings[match.home_id] - ratings[match.away_id]
            chance = np.exp(weights @ [1.0, apart])
            chance /= chance.sum()
            chances.append(chance)
            if match.scored == match.scored and match.conceded == match.conceded:
                results.append((match, apart, chance))
        for match, apart, chance in results:
            margin = match.scored - match.conceded
            happened = np.array([margin > 0, margin == 0, margin < 0], float)
            learned += 1
            weights += LEARNING_RATE / (1 + learned / 100) ** 0.5 * np.outer(happened - chance, [1.0, apart])
            surprise = margin - home_advantage - apart
            home_advantage += 0.01 * surprise
            ratings[match.home_id] += STEP * surprise
            ratings[match.away_id] -= STEP * surprise
    out = pd.DataFrame(np.reshape(chances, (-1, 3)), columns=["home_win", "draw", "away_win"])
    out.insert(0, "match_id", ordered["match_id"].to_numpy())
    return out


def match_forecast(matches: DataFrame) -> DataFrame:
    """Chances of home win, draw and away win in every match of the latest season, from earlier matches of its league.

    Matches without a kickoff are left out. One whose teams aren't known is forecast as
    that of two new teams.
    """
    known = matches.filter(F.col("kickoff").isNotNull() & F.col("status").isin("FT", "NS"))
    rows = known.select(
        "match_id", *LEAGUE_SEASON, "kickoff", F.col("home.id").alias("home_id"), F.col("away.id").alias("away_id"),
        F.when(has_result(), F.col("home.goals")).cast("double").alias("scored"),
        F.when(has_result(), F.col("away.goals")).cast("double").alias("conceded"))
    sent = rows.select(
        "match_id", *LEAGUE_SEASON, F.unix_micros("kickoff").alias("kickoff"),
        F.coalesce("home_id", F.lit(-1)).alias("home_id"), F.coalesce("away_id", F.lit(-2)).alias("away_id"), "scored", "conceded")
    chances = sent.groupBy("league_id").applyInPandas(
        rate_and_forecast, "match_id long, home_win double, draw double, away_win double")
    latest = rows.agg(F.max("season")).scalar()
    return rows.filter(F.col("season") == latest).select("match_id", "league_id", "kickoff", "home_id", "away_id").join(
        chances, "match_id")


def solve_strengths(meetings: pd.DataFrame) -> pd.DataFrame:
    """Strength of every team of one league-season from its sums by opponent.

    A team's strength is its mean goal difference plus its opponents' mean strength. Of all
    solutions the shortest one is taken, which has mean 0 in each group of linked teams.
    """
    teams, at = np.unique(meetings[["team_id", "opponent_id"]].to_numpy(), return_inverse=True)
    own, other = at.reshape(-1, 2).T
    matches = meetings["matches"].to_numpy(float)
    system = np.zeros((len(teams), len(teams)))
    np.add.at(system, (own, own), matches)
    np.add.at(system, (own, other), -matches)
    margins = np.bincount(own, meetings["margin"], len(teams))
    strengths = np.linalg.lstsq(system, margins, rcond=None)[0]
    return pd.DataFrame({
        "league_id": meetings["league_id"].iloc[0], "season": meetings["season"].iloc[0], "team_id": teams,
        "matches": np.bincount(own, matches, len(teams)).astype(int), "strength": strengths})


def team_strength(results: DataFrame) -> DataFrame:
    """Strength in goals per match of every team of a league-season, with the strength of its opponents counted in.

    ``results`` has one row for each team and match (see ``counted_results``); they are
    added up by opponent before a league-season meets in one task.
    """
    meetings = results.groupBy(*LEAGUE_SEASON, "team_id", "opponent_id").agg(
        F.count("*").alias("matches"), F.sum(F.col("scored") - F.col("conceded")).alias("margin"))
    return meetings.groupBy(*LEAGUE_SEASON).applyInPandas(
        solve_strengths, "league_id int, season int, team_id long, matches long, strength double")
