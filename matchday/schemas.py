"""Declared schemas of the raw inputs and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name.rstrip("_"), dtype) for name, dtype in fields.items()])


INT, LONG, STR, DBL, BOOL, TS = (
    T.IntegerType(),
    T.LongType(),
    T.StringType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
)

# One side (overall, home or away) of a standings entry.
SIDE = _struct(played=INT, win=INT, draw=INT, lose=INT, goals=_struct(for_=INT, against=INT))

STANDINGS_ENTRY = T.StructType(
    [
        T.StructField("rank", INT),
        T.StructField("team", _struct(id=LONG, name=STR)),
        T.StructField("points", INT),
        T.StructField("goalsDiff", INT),
        T.StructField("group", STR),
        T.StructField("form", STR),
        T.StructField("status", STR),
        T.StructField("description", STR),
        T.StructField("all", SIDE),
        T.StructField("home", SIDE),
        T.StructField("away", SIDE),
        T.StructField("update", STR),
    ]
)

STANDINGS_DOC = T.StructType(
    [
        T.StructField("fetch_id", LONG),
        T.StructField("fetched_at", TS),
        T.StructField("endpoint", STR),
        T.StructField("parameters", _struct(league=STR, season=STR)),
        T.StructField("errors", T.ArrayType(STR)),
        T.StructField("results", INT),
        T.StructField(
            "response",
            T.ArrayType(
                _struct(
                    league=_struct(
                        id=INT,
                        name=STR,
                        country=STR,
                        season=INT,
                        standings=T.ArrayType(T.ArrayType(STANDINGS_ENTRY)),
                    )
                )
            ),
        ),
    ]
)

PLAYER_PAGE = _struct(page_id=LONG, fetched_at=TS, body=STR)

# The parts of a saved players API response that the jobs read. Values are read as
# text, so that one of an unexpected type doesn't cost the rest of its page.
PLAYER_STATISTICS = _struct(
    team=_struct(id=STR),
    games=_struct(appearences=STR, minutes=STR, position=STR),
    shots=_struct(total=STR),
    goals=_struct(total=STR, conceded=STR, assists=STR),
    passes=_struct(total=STR, key=STR, accuracy=STR),
    cards=_struct(yellow=STR, red=STR),
)

PLAYER_PAGE_BODY = _struct(
    errors=STR,
    results=STR,
    parameters=_struct(team=STR, season=STR, page=STR),
    paging=_struct(total=STR),
    response=T.ArrayType(
        _struct(
            player=_struct(id=STR, name=STR, nationality=STR, injured=STR),
            statistics=T.ArrayType(PLAYER_STATISTICS),
        )
    ),
    end=BOOL,
)

# The same body, read for who the players are.
PLAYER_PAGE_PEOPLE = _struct(
    response=T.ArrayType(_struct(player=_struct(id=STR, firstname=STR, lastname=STR, birth=_struct(date=STR)))),
    end=BOOL,
)

SQUAD_CSV_LINE = _struct(file_name=STR, line_no=INT, line=STR)

MATCH_SIDE = _struct(id=LONG, name=STR, goals=INT)

MATCH_DOC = _struct(
    fetch_id=LONG, fetched_at=TS, match_id=LONG, league_id=INT, season=INT, round=INT, kickoff=TS, status=STR,
    home=MATCH_SIDE, away=MATCH_SIDE,
    players=T.ArrayType(_struct(team_id=LONG, player_id=LONG, minutes=INT)),
)

ACCOUNT = _struct(
    user_id=LONG, username=STR, password=STR, first_name=STR, last_name=STR, team_id=LONG, role=STR
)

ACCOUNT_REQUEST = _struct(
    request_id=LONG,
    requested_at=TS,
    action=STR,
    user_id=LONG,
    username=STR,
    password=STR,
    new_password=STR,
    confirm_password=STR,
    first_name=STR,
    last_name=STR,
    new_username=STR,
    team_input=STR,
    target_input=STR,
)

CONSOLE_STEP = _struct(
    step_id=LONG,
    session_id=LONG,
    typed_at=TS,
    action=STR,
    new_user_id=LONG,
    username=STR,
    password=STR,
    new_password=STR,
    confirm_password=STR,
    first_name=STR,
    last_name=STR,
    new_username=STR,
    team_input=STR,
    target_input=STR,
)

# Flat current standings, one row per team per league-season.
STANDINGS_COLUMNS = [
    ("league_id", INT), ("season", INT), ("team_id", LONG), ("rank", INT), ("team", STR),
    ("played", INT), ("win", INT), ("draw", INT), ("loss", INT), ("goals_for", INT), ("goals_against", INT),
    ("home_played", INT), ("home_win", INT), ("home_draw", INT), ("home_loss", INT),
    ("home_goals_for", INT), ("home_goals_against", INT),
    ("away_played", INT), ("away_win", INT), ("away_draw", INT), ("away_loss", INT),
    ("away_goals_for", INT), ("away_goals_against", INT),
    ("points", INT),
]

# Player statistics, one row per player, team and season.
PLAYER_COLUMNS = [
    ("season", INT), ("team_id", LONG), ("player_id", LONG), ("name", STR), ("nationality", STR),
    ("played", INT), ("minutes", INT), ("position", STR), ("shots", INT), ("goals", INT),
    ("goals_conceded", INT), ("assists", INT), ("passes", INT), ("key_passes", INT),
    ("accuracy", INT), ("yellow_cards", INT), ("red_cards", INT),
]

# The numeric statistics of a player row; missing values read as 0.
PLAYER_STAT_COLUMNS = [
    "played", "minutes", "shots", "goals", "goals_conceded", "assists", "passes",
    "key_passes", "accuracy", "yellow_cards", "red_cards",
]

ACCOUNT_COLUMNS = [name for name in ACCOUNT.fieldNames()]


def columns_schema(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in columns])
