"""Reports over saved match documents: fixtures, results and appearances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions import strip_outer_blanks
from matchday.operators.accounts import NO_TEAM, distinct_rows

LEAGUE_SEASON = ["league_id", "season"]
RESULTS = ["played", "win", "draw", "loss", "goals_for", "goals_against"]
MATCH_FIELDS = ["league_id", "season", "kickoff", "status", "home", "away"]


def newest(*fields: str) -> Column:
    """The fields of a match's newest document: latest fetched_at, then larger fetch_id."""
    return F.max_by(F.struct(*fields), F.struct("fetched_at", "fetch_id"))


def current_matches(docs: DataFrame) -> DataFrame:
    """The newest document of every match."""
    latest = docs.groupBy("match_id").agg(newest(*MATCH_FIELDS, "players").alias("m"))
    return latest.select("match_id", "m.*")


def has_result() -> Column:
    return (F.col("status") == "FT") & F.col("home.goals").isNotNull() & F.col("away.goals").isNotNull()


def sides(matches: DataFrame) -> DataFrame:
    """Two rows for each match, one seen from either team."""
    def seen_from(venue: str, own: str, other: str) -> Column:
        return F.struct(
            F.lit(venue).alias("venue"), F.col(f"{own}.id").alias("team_id"),
            F.col(f"{other}.id").alias("opponent_id"), strip_outer_blanks(F.col(f"{other}.name")).alias("opponent"),
            F.col(f"{own}.goals").alias("scored"), F.col(f"{other}.goals").alias("conceded"))

    both = F.explode(F.array(seen_from("home", "home", "away"), seen_from("away", "away", "home")))
    return matches.select(
        "match_id", *LEAGUE_SEASON, "kickoff", "status", has_result().alias("has_result"), both.alias("s")
    ).select("match_id", *LEAGUE_SEASON, "kickoff", "status", "has_result", "s.*")


def next_matches(matches: DataFrame, now: Column) -> DataFrame:
    """The next match of every team that has one after ``now``."""
    coming = sides(matches).filter((F.col("status") == "NS") & (F.col("kickoff") > now))
    first = coming.groupBy("team_id").agg(
        F.min(F.struct("kickoff", "match_id", "league_id", "venue", "opponent_id", "opponent")).alias("m"))
    return first.select("team_id", "m.*")


def match_previews(matches: DataFrame, now: Column, standings: DataFrame, injured: DataFrame) -> DataFrame:
    """Every coming match with both teams' ranks, earlier meetings and injured players.

    Meetings count at either ground, and are split by the teams' sides in the coming match.
    """
    home_id, away_id = F.col("home.id"), F.col("away.id")
    coming = matches.filter((F.col("status") == "NS") & (F.col("kickoff") > now)).select(
        "match_id", *LEAGUE_SEASON, "kickoff", home_id.alias("home_id"), away_id.alias("away_id"))
    margin = F.col("home.goals") - F.col("away.goals")
    met = matches.filter(has_result()).select(
        F.least(home_id, away_id).alias("one"), F.greatest(home_id, away_id).alias("two"),
        F.when(home_id <= away_id, margin).otherwise(-margin).alias("margin")).groupBy("one", "two").agg(
        F.count("*").alias("meetings"), F.count_if(F.col("margin") > 0).alias("one_won"),
        F.count_if(F.col("margin") == 0).alias("drawn"), F.count_if(F.col("margin") < 0).alias("two_won"))
    previews = coming.withColumn("one", F.least("home_id", "away_id")).withColumn(
        "two", F.greatest("home_id", "away_id")).join(met, ["one", "two"], "left")
    names = injured.groupBy("season", "team_id").agg(F.array_sort(F.collect_list("name")).alias("names"))
    for side in ("home", "away"):
        ranks = standings.select(*LEAGUE_SEASON, F.col("team_id").alias(f"{side}_id"), F.col("rank").alias(f"{side}_rank"))
        hurt = names.select("season", F.col("team_id").alias(f"{side}_id"), F.col("names").alias(f"{side}_injured"))
        previews = previews.join(ranks, [*LEAGUE_SEASON, f"{side}_id"], "left").join(hurt, ["season", f"{side}_id"], "left")

    def number(column: Column | str) -> Column:
        return F.coalesce(column, F.lit(0).cast("long"))

    home_first, none = F.col("home_id") <= F.col("away_id"), F.array().cast("array<string>")
    return previews.select(
        "match_id", "league_id", "kickoff", "home_id", "away_id", "home_rank", "away_rank", number("meetings").alias("meetings"),
        number(F.when(home_first, F.col("one_won")).otherwise(F.col("two_won"))).alias("home_won"), number("drawn").alias("drawn"),
        number(F.when(home_first, F.col("two_won")).otherwise(F.col("one_won"))).alias("away_won"),
        F.coalesce("home_injured", none).alias("home_injured"), F.coalesce("away_injured", none).alias("away_injured"))


def favourite_team_next_match(accounts: DataFrame, matches: DataFrame, now: Column) -> DataFrame:
    """Every fan with the next match of their team; fans of teams without one are left out."""
    fans = distinct_rows(accounts).filter(F.col("team_id") != NO_TEAM).select("user_id", "username", "team_id")
    return fans.join(next_matches(matches, now), "team_id").select(
        "user_id", "username", "team_id", "match_id", "league_id", "kickoff", "venue", "opponent_id", "opponent")


def first_appearances(matches: DataFrame) -> DataFrame:
    """When each player first played for each team in a season; the bench doesn't count."""
    played = matches.filter((F.col("status") == "FT") & F.col("kickoff").isNotNull()).select(
        "season", "kickoff", F.explode("players").alias("p"))
    return played.filter(F.col("p.minutes") > 0).groupBy(
        "season", F.col("p.team_id").alias("team_id"), F.col("p.player_id").alias("player_id")
    ).agg(F.min("kickoff").alias("first_at"))


def counted_results(matches: DataFrame) -> DataFrame:
    """Two rows for each match with a result between two different known teams."""
    return sides(matches).filter(F.col("has_result") & (F.col("team_id") != F.col("opponent_id")))


def team_runs(matches: DataFrame) -> DataFrame:
    """Every team's longest stretches of matches without a defeat and without a win, across seasons and leagues.

    Each defeat ends an unbeaten run and each win a winless one, so the number of them
    so far tells which run a match belongs to.
    """
    order = Window.partitionBy("team_id").orderBy("kickoff", "match_id")
    lost, won = F.col("scored") < F.col("conceded"), F.col("scored") > F.col("conceded")
    played = counted_results(matches).filter(F.col("kickoff").isNotNull()).select(
        "team_id", "match_id", "kickoff", F.lead("match_id").over(order).isNull().alias("last"),
        *[F.struct(F.lit(kind).alias("kind"), F.count(F.when(ends, 1)).over(order).alias("run"), ends.alias("ends")).alias(kind)
          for kind, ends in (("unbeaten", lost), ("winless", won))],
    ).withColumn("r", F.explode(F.array("unbeaten", "winless")))
    first, last = (pick(F.struct("kickoff", "match_id")) for pick in (F.min, F.max))
    runs = played.filter(~F.col("r.ends")).groupBy("team_id", F.col("r.kind").alias("kind"), "r.run").agg(
        first.alias("first"), last.alias("final"), F.count("*").alias("matches"), F.max("last").alias("ongoing"))
    return runs.select(
        "team_id", "kind", F.col("first.match_id").alias("first_match"), F.col("final.match_id").alias("last_match"),
        F.col("first.kickoff").alias("started"), F.col("final.kickoff").alias("ended"), "matches", "ongoing")


def _record(prefix: str, counts: Column) -> list[Column]:
    """Games, wins, draws, losses and goals of the rows for which ``counts`` holds."""
    def number(condition: Column) -> Column:
        return F.count(F.when(counts & condition, 1))

    def goals(column: str) -> Column:
        return F.coalesce(F.sum(F.when(counts, F.col(column).cast("long"))), F.lit(0).cast("long"))

    values = [
        number(F.lit(True)), number(F.col("scored") > F.col("conceded")), number(F.col("scored") == F.col("conceded")),
        number(F.col("scored") < F.col("conceded")), goals("scored"), goals("conceded")]
    return [value.alias(prefix + name) for name, value in zip(RESULTS, values)]


def results_check(standings: DataFrame, fetched: DataFrame, matches: DataFrame) -> DataFrame:
    """Numbers of the current tables that the match results contradict, one row for each.

    ``fetched`` has the time at which each league-season's table was fetched;
    only matches that began before it count.
    """
    known = sides(matches.filter(has_result())).join(fetched, LEAGUE_SEASON).filter(
        F.col("kickoff") < F.col("fetched_at"))
    slices = {"": F.lit(True), "home_": F.col("venue") == "home", "away_": F.col("venue") == "away"}
    key = [*LEAGUE_SEASON, "team_id"]
    totals = known.groupBy(*key).agg(*[c for prefix, counts in slices.items() for c in _record(prefix, counts)])
    totals = totals.withColumn("points", 3 * F.col("win") + F.col("draw"))
    measures = [prefix + name for prefix in slices for name in RESULTS] + ["points"]
    joined = standings.select(*key, F.struct(*measures).alias("feed")).join(
        totals.select(*key, F.struct(*measures).alias("own")), key, "left")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"feed.{m}").cast("int").alias("feed_value"),
                 F.coalesce(F.col(f"own.{m}"), F.lit(0)).cast("int").alias("results_value"))
        for m in measures]))
    return joined.select(*key, pairs.alias("p")).select(*key, "p.*").filter(
        ~F.col("feed_value").eqNullSafe(F.col("results_value")))


def live_table(matches: DataFrame) -> DataFrame:
    """League tables computed from the results alone; teams equal in everything share a rank."""
    rows = sides(matches).filter(F.col("team_id").isNotNull())
    table = rows.groupBy(*LEAGUE_SEASON, "team_id").agg(*_record("", F.coalesce("has_result", F.lit(False))))
    table = table.withColumn("points", 3 * F.col("win") + F.col("draw"))
    order = Window.partitionBy(*LEAGUE_SEASON).orderBy(
        F.desc("points"), (F.col("goals_for") - F.col("goals_against")).desc(), F.desc("goals_for"))
    return table.select(
        *LEAGUE_SEASON, F.rank().over(order).cast("long").alias("rank"), "team_id", *RESULTS, "points")
