"""Reports over the flat standings table and the snapshot history.

All functions take the flat standings (one row per league, season and team)
or the snapshot history and work on every league-season at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions import rounded_ratio, strip_outer_blanks

LEAGUE_SEASON = ["league_id", "season"]

# Default zone bounds on the feed's rank, inclusive; None leaves a side open.
DEFAULT_ZONES = (
    ("champions", 1, 4),
    ("europa", 5, 6),
    ("conference", 7, 7),
    ("relegation", 18, None),
)


def league_table(standings: DataFrame) -> DataFrame:
    """Position, team, points and results of every league-season, in rank order."""
    return standings.select(
        "league_id", "season", "rank", "team_id", "team", "points", "played", "win", "draw", "loss"
    ).orderBy("league_id", "season", "rank", "team_id")


def team_list(standings: DataFrame) -> DataFrame:
    """Id and name of every team of the current standings."""
    return standings.select("league_id", "season", "team_id", "team")


def team_lookup(standings: DataFrame, team_id: int | None) -> DataFrame:
    """The team's name in every league-season where it appears; empty if unknown."""
    rows = team_list(standings)
    if team_id is None:
        return rows.limit(0)
    return rows.filter(F.col("team_id") == F.lit(team_id).cast("long"))


def _rates(prefix: str, divisor: str, source_prefix: str | None = None) -> list[Column]:
    src = prefix if source_prefix is None else source_prefix
    return [
        rounded_ratio(F.col(f"{src}win"), F.col(divisor), scale=100).alias(f"{prefix}win_pct"),
        rounded_ratio(F.col(f"{src}goals_for"), F.col(divisor)).alias(f"{prefix}goals_for_per_game"),
        rounded_ratio(F.col(f"{src}goals_against"), F.col(divisor)).alias(
            f"{prefix}goals_against_per_game"
        ),
    ]


TEAM_STATS_COLUMNS = [
    "league_id", "season", "team_id", "rank", "team", "points",
    "played", "win", "draw", "loss", "goals_for", "goals_against",
    "home_played", "home_win", "home_draw", "home_loss", "home_goals_for", "home_goals_against",
    "away_played", "away_win", "away_draw", "away_loss", "away_goals_for", "away_goals_against",
]


def team_stats(standings: DataFrame, team_id: int | None = None, away_divisor: str = "away_played") -> DataFrame:
    """Overall, home and away record with win percentage and goals per game.

    Each slice uses its own games played as divisor. ``away_divisor`` set to
    ``"home_played"`` reproduces old reports that divided away figures by
    home games.
    """
    rows = standings
    if team_id is not None:
        rows = rows.filter(F.col("team_id") == F.lit(team_id).cast("long"))
    return rows.select(
        *TEAM_STATS_COLUMNS,
        *_rates("", "played"),
        *_rates("home_", "home_played"),
        *_rates("away_", away_divisor),
    )


def team_stats_away_compat(standings: DataFrame) -> DataFrame:
    """Away rates divided by home games played, as the original reports showed them."""
    return standings.select(
        "league_id", "season", "team_id", "away_played", "away_win", "away_goals_for",
        "away_goals_against", "home_played", *_rates("away_", "home_played"),
    )


def _zone_label(rank: Column, zones) -> Column:
    expr = None
    for name, low, high in zones:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (rank >= low)
        if high is not None:
            cond = cond & (rank <= high)
        expr = (F.when if expr is None else expr.when)(cond, F.lit(name))
    return expr


def _zone_order(zone: Column, zones) -> Column:
    expr = None
    for order, (name, _, _) in enumerate(zones):
        expr = (F.when if expr is None else expr.when)(zone == name, F.lit(order))
    return expr


def qualification_zones(standings: DataFrame, zones=DEFAULT_ZONES) -> DataFrame:
    """Teams in the qualification places and the relegation zone, per league-season.

    Bounds apply to the feed's rank as given; a NULL rank is in no zone.
    """
    labelled = standings.select(
        "league_id", "season", _zone_label(F.col("rank"), zones).alias("zone"),
        "rank", "team_id", "team", "points",
    ).filter(F.col("zone").isNotNull())
    return labelled.orderBy(
        "league_id", "season", _zone_order(F.col("zone"), zones), "rank", "team_id"
    )


def season_champions(standings: DataFrame) -> DataFrame:
    """The rank-1 team of every league-season and whether the season is complete.

    Complete means every team has played twice against each other team.
    """
    per_season = standings.groupBy(*LEAGUE_SEASON).agg(
        F.count(F.lit(1)).alias("teams"),
        F.sum(F.when(F.col("played").isNull(), 1).otherwise(0)).alias("null_played"),
        F.min("played").alias("min_played"),
        F.max("played").alias("max_played"),
    )
    complete = (
        (F.col("null_played") == 0)
        & (F.col("min_played") == 2 * (F.col("teams") - 1))
        & (F.col("max_played") == 2 * (F.col("teams") - 1))
    )
    leaders = standings.filter(F.col("rank") == 1)
    return leaders.join(per_season, LEAGUE_SEASON).select(
        "league_id", "season", "team_id", "team", "points",
        F.coalesce(complete, F.lit(False)).alias("complete"),
    )


def home_advantage(standings: DataFrame) -> DataFrame:
    """Win share and goals per game at home versus away, per league-season."""
    sums = standings.groupBy(*LEAGUE_SEASON).agg(
        F.count(F.lit(1)).alias("teams"),
        F.sum("home_win").alias("hw"),
        F.sum("home_played").alias("hp"),
        F.sum("away_win").alias("aw"),
        F.sum("away_played").alias("ap"),
        F.sum("home_goals_for").alias("hg"),
        F.sum("away_goals_for").alias("ag"),
    )

    def share(a: str, b: str) -> Column:
        return F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))

    return sums.select(
        "league_id", "season", "teams",
        share("hw", "hp").alias("home_win_share"),
        share("aw", "ap").alias("away_win_share"),
        share("hg", "hp").alias("home_goals_per_game"),
        share("ag", "ap").alias("away_goals_per_game"),
    )


def form_points(form: Column) -> Column:
    """3 points per 'W' and 1 per 'D' in the feed's form string."""
    wins = F.length(form) - F.length(F.regexp_replace(form, "W", ""))
    draws = F.length(form) - F.length(F.regexp_replace(form, "D", ""))
    return (wins * 3 + draws).cast("int")


def competition_rank(partition: list[str], value: str) -> Column:
    """1 + the number of rows of the partition with a larger non-NULL value."""
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc_nulls_last())
    return F.when(F.col(value).isNotNull(), F.rank().over(w)).cast("int")


def form_table(current_first_group: DataFrame) -> DataFrame:
    """Teams ranked by the points of their recent results as the feed reports them.

    Input: the current documents exploded to their first-group entries,
    with columns league_id, season and entry struct ``e``.
    """
    rows = current_first_group.select(
        "league_id", "season",
        F.col("e.team.id").alias("team_id"),
        strip_outer_blanks(F.col("e.team.name")).alias("team"),
        F.col("e.form").alias("form"),
    ).dropDuplicates(["league_id", "season", "team_id"])
    rows = rows.withColumn("form_points", form_points(F.col("form")))
    return rows.withColumn("form_rank", competition_rank(LEAGUE_SEASON, "form_points"))


def snapshot_history(entries: DataFrame) -> DataFrame:
    """Flat history rows of every valid snapshot, all groups."""
    e = F.col("e")
    return entries.select(
        "fetch_id", "fetched_at", "league_id", "season", "group_no",
        e.getField("group").alias("group_name"),
        e.getField("team").getField("id").alias("team_id"),
        strip_outer_blanks(e.getField("team").getField("name")).alias("team"),
        e.getField("rank").alias("rank"),
        e.getField("points").alias("points"),
        e.getField("goalsDiff").alias("goals_diff"),
        e.getField("form").alias("form"),
        e.getField("all").getField("played").alias("played"),
        e.getField("all").getField("win").alias("win"),
        e.getField("all").getField("draw").alias("draw"),
        e.getField("all").getField("lose").alias("loss"),
        e.getField("all").getField("goals").getField("for").alias("goals_for"),
        e.getField("all").getField("goals").getField("against").alias("goals_against"),
        e.getField("home").getField("played").alias("home_played"),
        e.getField("away").getField("played").alias("away_played"),
    ).dropDuplicates(["fetch_id", "group_no", "team_id"])


def rank_changes(history: DataFrame) -> DataFrame:
    """Movement and points gained between consecutive snapshots of each team.

    Snapshots are ordered by fetched_at, ties by fetch_id, so documents
    stored late take their place by time.
    """
    w = Window.partitionBy("league_id", "season", "team_id").orderBy("fetched_at", "fetch_id")
    prev = history.select(
        "fetch_id", "fetched_at", "league_id", "season", "team_id", "rank", "points",
        F.lag("rank").over(w).alias("prev_rank"),
        F.lag("points").over(w).alias("prev_points"),
        F.lag("fetch_id").over(w).alias("prev_fetch"),
    )
    return prev.filter(F.col("prev_fetch").isNotNull()).select(
        "fetch_id", "fetched_at", "league_id", "season", "team_id", "prev_rank", "rank",
        (F.col("prev_rank") - F.col("rank")).cast("int").alias("rank_change"),
        (F.col("points") - F.col("prev_points")).cast("int").alias("points_gained"),
    )


def league_strength(history: DataFrame) -> DataFrame:
    """How far points and goal difference spread in each league-season.

    Takes history rows of one snapshot per league-season. Missing values are
    skipped; a league-season with none at all gets NULL.
    """
    def spread(column: str) -> Column:
        return (F.max(column) - F.min(column)).cast("int")

    return history.groupBy(*LEAGUE_SEASON).agg(
        F.count(F.lit(1)).alias("teams"),
        F.avg("played").alias("avg_played"),
        F.stddev_pop("points").alias("points_stddev"),
        spread("points").alias("points_range"),
        F.stddev_pop("goals_diff").alias("goal_diff_stddev"),
        spread("goals_diff").alias("goal_diff_range"),
    )


def standings_checks(entries: DataFrame) -> DataFrame:
    """Entries whose numbers contradict each other, one row per failed check."""
    e = F.col("e")
    sides = {s: e.getField(s) for s in ("all", "home", "away")}

    def num(side: str, path: str) -> Column:
        v = sides[side]
        for p in path.split("."):
            v = v.getField(p)
        return v

    six = ["played", "win", "draw", "lose", "goals.for", "goals.against"]
    missing = e.getField("rank").isNull() | e.getField("points").isNull() | e.getField("goalsDiff").isNull()
    for side in sides:
        missing = missing | sides[side].isNull() | sides[side].getField("goals").isNull()
        for path in six:
            missing = missing | num(side, path).isNull()

    split = F.lit(False)
    for path in six:
        split = split | F.coalesce(num("all", path) != num("home", path) + num("away", path), F.lit(False))
    results = num("all", "win") + num("all", "draw") + num("all", "lose") != num("all", "played")
    points = e.getField("points") != num("all", "win") * 3 + num("all", "draw")
    goal_diff = e.getField("goalsDiff") != num("all", "goals.for") - num("all", "goals.against")

    checks = F.array(
        F.when(missing, F.lit("missing")),
        F.when(split, F.lit("split")),
        F.when(F.coalesce(results, F.lit(False)), F.lit("results")),
        F.when(F.coalesce(points, F.lit(False)), F.lit("points")),
        F.when(F.coalesce(goal_diff, F.lit(False)), F.lit("goal_difference")),
    )
    failed = entries.select(
        "fetch_id", "league_id", "season",
        e.getField("team").getField("id").alias("team_id"),
        F.explode(F.array_compact(checks)).alias("check_name"),
    )
    return failed.dropDuplicates(["fetch_id", "team_id", "check_name"])


def league_documents(standings: DataFrame) -> DataFrame:
    """One nested row per league-season with its teams in rank order."""
    team = F.struct(
        "rank", "team_id", "team", "points", "played", "win", "draw", "loss",
        "goals_for", "goals_against",
    )
    return standings.groupBy(*LEAGUE_SEASON).agg(
        F.array_sort(
            F.collect_list(team),
            lambda a, b: F.when(a["rank"].isNull() & b["rank"].isNotNull(), 1)
            .when(a["rank"].isNotNull() & b["rank"].isNull(), -1)
            .when(a["rank"] < b["rank"], -1)
            .when(a["rank"] > b["rank"], 1)
            .when(a["team_id"] < b["team_id"], -1)
            .when(a["team_id"] > b["team_id"], 1)
            .otherwise(0),
        ).alias("teams")
    )


def zone_counts_by_team(zones: DataFrame) -> DataFrame:
    """Seasons each team finished in each zone, and the last such season."""
    return zones.groupBy("team_id", "zone").agg(
        F.count_distinct("league_id", "season").alias("seasons"),
        F.max("season").alias("last_season"),
    )
