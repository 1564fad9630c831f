"""Which players a team fields together."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEAM_SEASON = ["season", "team_id"]


def lineups(matches: DataFrame) -> DataFrame:
    """The players that each side of each finished match fielded, the bench left out."""
    played = matches.filter(F.col("status") == "FT").select(
        "match_id", "season", F.explode(F.array_distinct(F.array("home.id", "away.id"))).alias("team_id"), "players")
    fielded = F.filter("players", lambda p: (p.team_id == F.col("team_id")) & (p.minutes > 0) & p.player_id.isNotNull())
    sets = played.select("match_id", *TEAM_SEASON, F.array_distinct(fielded.player_id).alias("players"))
    return sets.filter(F.size("players") > 0)


def largest_common_groups(sides: list[frozenset[int]], least: int) -> dict[frozenset[int], int]:
    """Every set of players that ``least`` sides hold together and to which none can be added, with its number of sides.

    Players are added one by one in a fixed order. A branch ends where all that could
    still be added lies within a group found before.
    """
    holding: dict[int, int] = {}  # for each player, the sides as bits
    for bit, side in enumerate(sides):
        for player in side:
            holding[player] = holding.get(player, 0) | 1 << bit
    common = sorted((p for p in holding if holding[p].bit_count() >= least), key=lambda p: (holding[p].bit_count(), p))
    found: dict[frozenset[int], int] = {}

    def extend(group: frozenset[int], held: int, rest: list[int]) -> None:
        rest = [p for p in rest if (held & holding[p]).bit_count() >= least]
        # Whoever is in all of these sides belongs to every larger group.
        always = [p for p in rest if held & holding[p] == held]
        group, rest = group.union(always), [p for p in rest if held & holding[p] != held]
        if any(group.union(rest) <= other for other in found):
            return
        for i, player in enumerate(rest):
            extend(group | {player}, held & holding[player], rest[i + 1:])
        if not any(group <= other for other in found):
            found[group] = held.bit_count()

    extend(frozenset(), (1 << len(sides)) - 1, common)
    return found


def core_lineups(matches: DataFrame, share: float = 0.5) -> DataFrame:
    """Largest groups of two or more players whom a team fields together in ``share`` of its matches of a season.

    A team's line-ups of one season, a few dozen, meet in one task.
    """
    def cores(rows: pd.DataFrame) -> pd.DataFrame:
        sides = [frozenset(players) for players in rows["players"]]
        groups = largest_common_groups(sides, max(1, math.ceil(share * len(sides) - 1e-9)))
        return pd.DataFrame(
            [(rows["season"].iloc[0], rows["team_id"].iloc[0], sorted(group), together, len(sides))
             for group, together in groups.items() if len(group) > 1],
            columns=["season", "team_id", "players", "together", "lineups"])

    return lineups(matches).groupBy(*TEAM_SEASON).applyInPandas(
        cores, "season int, team_id long, players array<long>, together long, lineups long")
