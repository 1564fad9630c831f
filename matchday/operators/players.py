"""The players table and the squad reports built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday import schemas
from matchday.functions import group_order, position_group, rounded_ratio
from matchday.sources.squad_csv import FIELDS, TEXT_FIELDS

PLAYER_KEY = ["season", "team_id", "player_id"]
TEAM_SEASON = ["season", "team_id"]


def team_seasons(standings: DataFrame) -> DataFrame:
    """Distinct (season, team_id) of the standings, with its league and name.

    A team listed in two leagues of one season keeps the smaller league.
    """
    return standings.groupBy(*TEAM_SEASON).agg(
        F.min_by(F.struct("league_id", "team"), "league_id").alias("t")
    ).select(*TEAM_SEASON, F.col("t.league_id").alias("league_id"), F.col("t.team").alias("team"))


def players_table(json_rows: DataFrame, csv_rows: DataFrame, standings: DataFrame) -> DataFrame:
    """Both player sources merged, limited to teams of the current standings.

    When both sources hold a key, the row parsed from the API pages wins.
    One aggregate over the union picks it, so the merge costs a single
    shuffle on the key; players at two clubs keep one row per club.
    """
    cols = [n for n, _ in schemas.PLAYER_COLUMNS]
    both = json_rows.select(*cols, F.lit(0).alias("source")).unionByName(
        csv_rows.select(*cols, F.lit(1).alias("source"))
    )
    merged = both.groupBy(*PLAYER_KEY).agg(
        F.min_by(F.struct(*cols[3:]), "source").alias("v")
    ).select(*PLAYER_KEY, *[F.col(f"v.{n}").alias(n) for n in cols[3:]])
    keys = standings.select(*TEAM_SEASON).distinct()
    return merged.join(keys, TEAM_SEASON, "left_semi")


def conversion_rate(goals: Column, shots: Column) -> Column:
    """Goals per 100 shots, 2 decimals; NULL without shots."""
    return rounded_ratio(goals, shots, scale=100)


SQUAD_COLUMNS = [
    "league_id", "season", "team_id", "team", "position_group", "group_order", "player_id", "name",
    "nationality", "played", "minutes", "shots", "goals", "conversion_rate", "assists", "passes",
    "key_passes", "accuracy", "yellow_cards", "red_cards",
]


def squad_rows(players: DataFrame, standings: DataFrame, team_id: int | None = None) -> DataFrame:
    """Every team's squad by position group, in no order.

    The team side is one row per team-season; adaptive execution broadcasts
    it when its measured size allows and shuffles both sides otherwise.
    """
    if team_id is not None:
        players = players.filter(F.col("team_id") == F.lit(team_id).cast("long"))
    rows = players.select(
        "*",
        position_group(F.col("position")).alias("position_group"),
        group_order(F.col("position")).alias("group_order"),
        conversion_rate(F.col("goals"), F.col("shots")).alias("conversion_rate"),
    ).filter(F.col("position_group").isNotNull())
    joined = rows.join(team_seasons(standings), TEAM_SEASON)
    return joined.select(*SQUAD_COLUMNS)


def squad_report(players: DataFrame, standings: DataFrame, team_id: int | None = None) -> DataFrame:
    """Every team's squad by position group, ordered for reading."""
    return squad_rows(players, standings, team_id).orderBy(
        "league_id", "season", "team_id", "group_order", F.desc("minutes"), "player_id"
    )


def squad_top_n(report: DataFrame, n: int = 20) -> DataFrame:
    """The n most-used players of each team and position group.

    The window is partitioned by team, season and group, and the limit lets
    Spark keep only the first n rows of each group before the window runs.
    """
    w = Window.partitionBy("season", "team_id", "position_group").orderBy(
        F.desc("minutes"), "player_id"
    )
    ranked = report.withColumn("slot", F.row_number().over(w)).filter(F.col("slot") <= n)
    return ranked.select(
        "league_id", "season", "team_id", "team", "position_group", F.col("slot").cast("int"),
        "player_id", "name", "minutes", "played", "goals", "conversion_rate",
    )


def squad_composition(players: DataFrame) -> DataFrame:
    """Players per team-season in each position group."""
    group = position_group(F.col("position"))

    def count_group(word: str) -> Column:
        return F.count(F.when(group == word, 1))

    return players.groupBy(*TEAM_SEASON).agg(
        F.count(F.lit(1)).alias("players"),
        count_group("Defender").alias("defenders"),
        count_group("Midfielder").alias("midfielders"),
        count_group("Attacker").alias("attackers"),
        count_group("Goalkeeper").alias("goalkeepers"),
        F.count(F.when(group.isNull(), 1)).alias("other_position"),
    )


def top_scorers(players: DataFrame, standings: DataFrame, k: int = 10) -> DataFrame:
    """The top k goal scorers of each league-season; ties share a rank.

    Rows are per player and club and are never summed. The rank filter is
    a window group limit, so each league-season keeps only its leading rows.
    """
    scorers = players.filter(F.col("goals") > 0).join(team_seasons(standings), TEAM_SEASON)
    w = Window.partitionBy("league_id", "season").orderBy(F.desc("goals"))
    ranked = scorers.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select(
        "league_id", "season", "rank", "player_id", "name", "team_id", "team", "goals", "assists", "minutes"
    )


def season_name() -> Column:
    """A player's name at the club with most minutes, ties to the smaller team_id."""
    return F.max_by("name", F.struct(F.col("minutes"), (-F.col("team_id")).alias("neg_team")))


def player_season_totals(players: DataFrame) -> DataFrame:
    """A player's season summed over every club they played for."""
    sums = ["played", "minutes", "shots", "goals", "assists", "yellow_cards", "red_cards"]
    return players.groupBy("season", "player_id").agg(
        season_name().alias("name"),
        F.count(F.lit(1)).alias("clubs"),
        *[F.sum(F.col(c).cast("long")).alias(c) for c in sums],
    )


def player_transfers(players: DataFrame, first_appearances: DataFrame) -> DataFrame:
    """Players with two or more clubs in a season, and the clubs in order of first appearance.

    ``first_appearances`` has the time ``first_at`` per season, team and player.
    Clubs without an appearance come last; ties go to the smaller team_id.
    """
    rows = players.join(first_appearances, PLAYER_KEY, "left")
    club = F.struct(F.col("first_at").isNull().alias("unseen"), "first_at", "team_id")
    grouped = rows.groupBy("season", "player_id").agg(
        season_name().alias("name"), F.array_sort(F.collect_set(club)).alias("c"))
    return grouped.filter(F.size("c") > 1).select(
        "season", "player_id", "name",
        F.col("c.team_id").alias("clubs"), F.col("c.first_at").alias("first_appearances"))


def player_careers(players: DataFrame) -> DataFrame:
    """Seasons, clubs, goals and minutes of every player's whole career."""
    return players.groupBy("player_id").agg(
        F.count_distinct("season").alias("seasons"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count_distinct("team_id").alias("clubs"),
        F.sum(F.col("goals").cast("long")).alias("goals"),
        F.sum(F.col("minutes").cast("long")).alias("minutes"),
    )


def team_discipline(standings: DataFrame, players: DataFrame) -> DataFrame:
    """Cards collected per game played by every team of the standings."""
    cards = players.groupBy(*TEAM_SEASON).agg(
        F.sum(F.col("yellow_cards").cast("long")).alias("yellow_cards"),
        F.sum(F.col("red_cards").cast("long")).alias("red_cards"),
    )
    joined = standings.select("league_id", "season", "team_id", "played").join(cards, TEAM_SEASON, "left")
    yellow = F.coalesce(F.col("yellow_cards"), F.lit(0).cast("long"))
    red = F.coalesce(F.col("red_cards"), F.lit(0).cast("long"))
    return joined.select(
        "league_id", "season", "team_id", yellow.alias("yellow_cards"), red.alias("red_cards"),
        F.try_divide((yellow + red).cast("double"), F.col("played").cast("double")).alias("cards_per_game"),
    )


def _csv_text(value: Column) -> Column:
    escaped = F.regexp_replace(F.regexp_replace(value, r"\\", r"\\\\"), '"', r'\\"')
    return F.when(value.isNull(), F.lit("")).otherwise(F.concat(F.lit('"'), escaped, F.lit('"')))


def csv_lines(players: DataFrame) -> DataFrame:
    """Each player row as one headerless 16-field line of the squad files."""
    fields = [
        _csv_text(F.col(c)) if c in TEXT_FIELDS else F.coalesce(F.col(c).cast("string"), F.lit(""))
        for c in FIELDS
    ]
    return players.select("season", "team_id", "player_id", F.concat_ws(",", *fields).alias("line"))


def minutes_percentiles(report: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of minutes per season and position group.

    ``percentile_approx`` keeps a fixed-size summary per group that merges
    across tasks; with the default accuracy the returned values sit within
    1/accuracy of the exact rank.
    """
    return report.groupBy("season", "position_group").agg(
        F.count(F.lit(1)).alias("players"),
        F.percentile_approx("minutes", 0.5, accuracy).cast("int").alias("p50_minutes"),
        F.percentile_approx("minutes", 0.9, accuracy).cast("int").alias("p90_minutes"),
    )
