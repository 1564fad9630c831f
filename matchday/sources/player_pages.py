"""Saved players API pages: parsing, classification and flattening.

Bodies are parsed inside the JVM with ``from_json`` and a declared schema. Only a
body that is not one whole JSON object is invalid; a value of an unexpected type
reads as missing and leaves the rest of the page as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday import schemas


def parse_bodies(pages: DataFrame, body: T.StructType = schemas.PLAYER_PAGE_BODY) -> DataFrame:
    """page_id, fetched_at and the parsed body ``j``, NULL when it is invalid.

    The parser stops after the first JSON value, so text after it would go
    unseen. Each body is therefore read as the first of two array elements,
    and counts only if the second one is found right behind it.
    """
    framed = F.concat(F.lit("["), F.col("body"), F.lit(',{"end":true}]'))
    read = pages.select(
        "page_id", "fetched_at", F.from_json(framed, T.ArrayType(body)).alias("both")
    )
    whole = (F.size("both") == 2) & F.get("both", F.lit(1)).getField("end")
    return read.select("page_id", "fetched_at", F.when(whole, F.get("both", F.lit(0))).alias("j"))


def whole_number(text: Column, dtype: str = "int") -> Column:
    """Text of a JSON number as an integer; decimals are cut, other text is NULL."""
    return F.coalesce(text.try_cast(dtype), text.try_cast("double").try_cast(dtype))


def _is_invalid_json() -> Column:
    return F.col("j").isNull()


def _has_errors() -> Column:
    text = F.regexp_replace(F.col("j.errors"), r"\s", "")
    return F.col("j.errors").isNotNull() & (text != "null") & (text != "[]")


def _is_empty() -> Column:
    return F.coalesce(F.size("j.response") <= 0, F.lit(True))


def _first_stat_team(element: Column) -> Column:
    team = F.get(element.getField("statistics"), F.lit(0)).getField("team")
    return team.getField("id").try_cast("long")


def page_status(parsed: DataFrame) -> Column:
    """The first failed check of a page, or 'ok'."""
    no_team = F.col("j.parameters.team").isNull() & F.exists(
        "j.response", lambda x: _first_stat_team(x).isNull()
    )
    mismatch = ~F.col("j.results").try_cast("long").eqNullSafe(F.size("j.response").cast("long"))
    return (
        F.when(_is_invalid_json(), "invalid_json")
        .when(_has_errors(), "error")
        .when(_is_empty(), "empty")
        .when(mismatch, "count_mismatch")
        .when(no_team, "no_team")
        .otherwise("ok")
    )


def classify_pages(pages: DataFrame) -> DataFrame:
    """One row per distinct page with its status.

    The status is computed where the page is read; only the small
    (page_id, fetched_at, status) rows are shuffled to collapse copies.
    """
    parsed = parse_bodies(pages)
    return (
        parsed.select("page_id", "fetched_at", page_status(parsed).alias("status"))
        .groupBy("page_id")
        .agg(F.min("fetched_at").alias("fetched_at"), F.min("status").alias("status"))
    )


def usable(parsed: DataFrame) -> Column:
    """A page is used when its body is valid JSON with a non-empty response."""
    return ~_is_invalid_json() & ~_is_empty()


def quarantined_pages(parsed: DataFrame) -> DataFrame:
    """Pages that are not used, with the reason."""
    reason = F.when(_is_invalid_json(), "invalid_json").when(_has_errors(), "error").otherwise("empty")
    return (
        parsed.filter(~usable(parsed))
        .select("page_id", "fetched_at", reason.alias("reason"))
        .dropDuplicates(["page_id"])
    )


def page_players(parsed: DataFrame) -> DataFrame:
    """One row per response element of every used page.

    Columns: page_id, fetched_at, pos (element position), season, team_id,
    the player struct ``p`` and ``s``, the first statistics entry (NULL when
    the player has none). The team is the requested one when the page echoes
    it, else the team of the first statistics entry.
    """
    elements = parsed.filter(usable(parsed)).select(
        "page_id",
        "fetched_at",
        F.col("j.parameters.season").try_cast("int").alias("season"),
        F.col("j.parameters.team").try_cast("long").alias("requested_team"),
        F.posexplode("j.response").alias("pos", "x"),
    )
    first_stat = F.get(F.col("x.statistics"), 0)
    return elements.select(
        "page_id",
        "fetched_at",
        "pos",
        "season",
        F.coalesce(F.col("requested_team"), _first_stat_team(F.col("x"))).alias("team_id"),
        F.col("x.player").alias("p"),
        first_stat.alias("s"),
    )


def page_people(pages: DataFrame) -> DataFrame:
    """id, firstname, lastname and birth_date of every player of every used page."""
    parsed = parse_bodies(pages, schemas.PLAYER_PAGE_PEOPLE)
    players = parsed.filter(usable(parsed)).select(F.explode("j.response.player").alias("p"))
    return players.select(
        F.col("p.id").try_cast("long").alias("id"), "p.firstname", "p.lastname", F.col("p.birth.date").alias("birth_date"))


def stat_columns(s: Column) -> list[Column]:
    """The eleven numeric statistics of a player row, missing ones as 0."""
    paths = {
        "played": ("games", "appearences"),
        "minutes": ("games", "minutes"),
        "shots": ("shots", "total"),
        "goals": ("goals", "total"),
        "goals_conceded": ("goals", "conceded"),
        "assists": ("goals", "assists"),
        "passes": ("passes", "total"),
        "key_passes": ("passes", "key"),
        "accuracy": ("passes", "accuracy"),
        "yellow_cards": ("cards", "yellow"),
        "red_cards": ("cards", "red"),
    }
    return [
        F.coalesce(whole_number(s.getField(a).getField(b)), F.lit(0)).alias(name) for name, (a, b) in paths.items()
    ]


def latest_per_player(rows: DataFrame, value: Column) -> DataFrame:
    """Per (season, team_id, player_id), ``value`` from the newest page.

    Newest is the latest fetched_at, ties to the larger page_id, then the
    earlier element of the page. ``max_by`` is aggregated partially in
    each task before the shuffle, so many copies of a page or a player do
    not pile up in one task.
    """
    order = F.struct("fetched_at", "page_id", (-F.col("pos")).alias("neg_pos"))
    return (
        rows.groupBy("season", "team_id", "player_id")
        .agg(F.max_by(value, order).alias("v"))
    )


def player_rows(parsed: DataFrame) -> DataFrame:
    """Typed player statistics, one row per player, team and season."""
    elements = page_players(parsed).filter(F.col("team_id").isNotNull())
    elements = elements.withColumn("player_id", F.col("p.id").try_cast("long"))
    value = F.struct(
        F.col("p.name").alias("name"),
        F.col("p.nationality").alias("nationality"),
        F.col("s.games.position").alias("position"),
        *stat_columns(F.col("s")),
    )
    latest = latest_per_player(elements, value)
    return latest.select(
        "season", "team_id", "player_id",
        *[F.col(f"v.{n}").alias(n) for n, _ in schemas.PLAYER_COLUMNS[3:]],
    )


def players_without_team(parsed: DataFrame) -> DataFrame:
    """Response elements of used pages that name no team."""
    return (
        page_players(parsed)
        .filter(F.col("team_id").isNull())
        .select("page_id", "pos", F.col("p.id").try_cast("long").alias("player_id"), F.col("p.name").alias("name"))
        .dropDuplicates(["page_id", "pos"])
    )


def injured_players(parsed: DataFrame) -> DataFrame:
    """Players whose newest page lists them as injured."""
    elements = page_players(parsed).filter(F.col("team_id").isNotNull())
    elements = elements.withColumn("player_id", F.col("p.id").try_cast("long"))
    value = F.struct(
        F.col("p.injured").try_cast("boolean").alias("injured"),
        F.col("p.name").alias("name"),
        F.col("s.games.position").alias("position"),
    )
    latest = latest_per_player(elements, value)
    return latest.filter(F.col("v.injured")).select(
        "season", "team_id", "player_id", F.col("v.name").alias("name"), F.col("v.position").alias("position")
    )


def saved_page_numbers(parsed: DataFrame) -> DataFrame:
    """Which page of which team-season every used page is, and how many there are.

    The team is the requested one when the page echoes it, else the first that its
    players' statistics name; pages that show none are left out.
    """
    shown = F.flatten(F.transform(
        "j.response", lambda x: F.coalesce(
            F.transform(x.getField("statistics"), lambda s: s.getField("team").getField("id").try_cast("long")),
            F.array().cast("array<bigint>"))))
    first_shown = F.get(F.filter(shown, lambda team: team.isNotNull()), F.lit(0))
    return parsed.filter(usable(parsed)).select(
        F.col("j.parameters.season").try_cast("int").alias("season"),
        F.coalesce(F.col("j.parameters.team").try_cast("long"), first_shown).alias("team_id"),
        F.coalesce(F.col("j.parameters.page").try_cast("int"), F.lit(1)).alias("page"),
        F.col("j.paging.total").try_cast("int").alias("total"),
    ).filter(F.col("team_id").isNotNull())


def missing_pages(team_seasons: DataFrame, saved: DataFrame) -> DataFrame:
    """Pages of the given team-seasons that are not among the saved ones.

    A team-season needs every page up to the largest total that its pages name,
    and at least the first.
    """
    key = ["season", "team_id"]
    totals = saved.groupBy(*key).agg(F.max("total").alias("total"))
    last = F.greatest(F.col("total"), F.lit(1))
    needed = team_seasons.select(*key).distinct().join(totals, key, "left").select(
        *key, F.explode(F.sequence(F.lit(1), last)).alias("page"))
    return needed.join(saved.select(*key, "page").distinct(), [*key, "page"], "left_anti")
