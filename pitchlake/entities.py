"""Raw schemas and cleaning rules for the ten football entities.

Loading, staging, profiling and streaming are all driven by these declarations, so adding a column
or default only requires a change to this file.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column

from pitchlake.functions.expressions import quoted
from pitchlake.functions.text import strip_leading_comma
from pitchlake.functions.typed_text import utc_timestamp

# Sentinel values that replace nulls in stage tables.
UNKNOWN_TEXT = "Unknown"
UNKNOWN_NUMBER = -1
OPEN_ENDED = "2099-12-31 23:59:59"


@dataclass(frozen=True, eq=False)
class Entity:
    """The schema and raw-to-stage cleaning rules for one record type.

    Attributes:
        name: base name for the entity's tables, files and error directories.
        columns: raw column names and Spark types, in table and CSV order.
        required: non-nullable columns; a row with a null in any of them is quarantined.
        key: deduplication key columns; if empty, duplicates are kept.
        defaults: values that replace nulls.
        fixes: expressions that clean or convert a column, applied after the defaults.
        dropped: raw columns that are not staged.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    defaults: Mapping[str, str | int | float] = field(default_factory=dict)
    fixes: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    dropped: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        referenced_columns = {
            *self.required,
            *self.key,
            *self.defaults,
            *self.fixes,
            *self.dropped,
        }
        if unknown_columns := sorted(referenced_columns - set(self.columns)):
            raise ValueError(
                f"the rules of {self.name} name unknown columns: {unknown_columns}"
            )
        if not set(self.key) <= set(self.required):
            raise ValueError(
                f"the key of {self.name} must be among its required columns"
            )

    @property
    def schema(self) -> str:
        """The raw schema as DDL."""
        return ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def staged_columns(self) -> list[str]:
        """The columns of the stage table."""
        return [name for name in self.columns if name not in self.dropped]

    def columns_up_to(self, last_column: str | None = None) -> list[str]:
        """Return the key and raw columns through `last_column` (default: last staged column)."""
        last_index = list(self.columns).index(last_column or self.staged_columns[-1])
        return [
            name
            for i, name in enumerate(self.columns)
            if i <= last_index or name in self.key
        ]


def _parse_columns(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


APPEARANCES = Entity(
    "appearances",
    _parse_columns("""
        appearance_id string, game_id bigint, player_id bigint, player_club_id bigint,
        competition_id string, date date, goals bigint, assists bigint, yellow_cards bigint,
        red_cards bigint, minutes_played bigint, player_name string, player_current_club_id bigint
    """),
    required=(
        "appearance_id",
        "game_id",
        "player_id",
        "player_club_id",
        "competition_id",
    ),
    key=("appearance_id",),
    dropped=("player_name", "player_current_club_id"),
)

CLUB_GAMES = Entity(
    "club_games",
    _parse_columns("""
        game_id bigint, club_id bigint, opponent_id bigint, hosting string, own_goals bigint,
        opponent_goals bigint, own_position bigint, opponent_position bigint,
        own_manager_name string, opponent_manager_name string
    """),
    required=("game_id", "club_id", "opponent_id"),
    key=("game_id",),
    defaults={
        "own_position": UNKNOWN_NUMBER,
        "opponent_position": UNKNOWN_NUMBER,
        "own_manager_name": UNKNOWN_TEXT,
        "opponent_manager_name": UNKNOWN_TEXT,
    },
)

CLUBS = Entity(
    "clubs",
    _parse_columns("""
        club_id bigint, name string, domestic_competition_id string, stadium_name string,
        stadium_seats bigint, coach_name string, total_market_value bigint, average_age double,
        foreigners_number bigint, foreigners_percentage double, national_team_players bigint,
        net_transfer_record string, last_season bigint, filename string, url string
    """),
    required=("club_id", "name", "domestic_competition_id"),
    key=("club_id",),
    defaults={"coach_name": UNKNOWN_TEXT},
    dropped=(
        "total_market_value",
        "average_age",
        "foreigners_number",
        "foreigners_percentage",
        "national_team_players",
        "net_transfer_record",
        "last_season",
        "filename",
        "url",
    ),
)

COMPETITIONS = Entity(
    "competitions",
    _parse_columns("""
        competition_id string, name string, type string, country_id bigint, confederation string,
        country_name string, domestic_league_code string, competition_code string, url string
    """),
    required=("competition_id", "name", "type", "country_id", "confederation"),
    key=("competition_id",),
    defaults={"country_name": "International", "domestic_league_code": "INT"},
    dropped=("competition_code", "url"),
)

GAME_EVENTS = Entity(
    "game_events",
    _parse_columns("""
        game_event_id string, game_id bigint, club_id bigint, player_id bigint, event_type string,
        event_minute bigint, player_in_id bigint, player_assist_id bigint, description string,
        date date
    """),
    required=("game_event_id", "game_id", "club_id", "player_id"),
    key=("game_event_id",),
    defaults={
        "player_in_id": UNKNOWN_NUMBER,
        "player_assist_id": UNKNOWN_NUMBER,
        "description": "N/A",
    },
    fixes={"description": strip_leading_comma},
    dropped=("date",),
)

GAME_LINEUPS = Entity(
    "game_lineups",
    _parse_columns("""
        game_lineups_id string, game_id bigint, club_id bigint, player_id bigint, type string,
        position string, number bigint, team_captain bigint, date date, player_name string
    """),
    required=("game_lineups_id", "game_id", "club_id", "player_id"),
    key=("game_lineups_id",),
    defaults={
        "type": UNKNOWN_TEXT,
        "position": UNKNOWN_TEXT,
        "number": UNKNOWN_NUMBER,
        "team_captain": UNKNOWN_NUMBER,
    },
    dropped=("date", "player_name"),
)

GAMES = Entity(
    "games",
    _parse_columns("""
        game_id bigint, competition_id string, date date, home_club_id bigint, away_club_id bigint,
        season bigint, home_club_goals bigint, away_club_goals bigint, round_name string,
        home_club_manager_name string, away_club_manager_name string, stadium string,
        attendance bigint, referee string, url string, home_club_formation string,
        away_club_formation string, home_club_name string, away_club_name string,
        aggregate string, competition_type string
    """),
    required=("game_id", "competition_id", "date", "home_club_id", "away_club_id"),
    key=("game_id",),
    defaults={
        "home_club_manager_name": UNKNOWN_TEXT,
        "away_club_manager_name": UNKNOWN_TEXT,
        "stadium": UNKNOWN_TEXT,
        "attendance": UNKNOWN_NUMBER,
        "referee": UNKNOWN_TEXT,
    },
    dropped=(
        "url",
        "home_club_formation",
        "away_club_formation",
        "home_club_name",
        "away_club_name",
        "aggregate",
        "competition_type",
    ),
)

PLAYER_VALUATIONS = Entity(
    "player_valuations",
    _parse_columns("""
        player_id bigint, date date, market_value_in_eur bigint, current_club_id bigint,
        player_club_domestic_competition_id string
    """),
    required=("player_id", "date", "market_value_in_eur"),
    dropped=("current_club_id", "player_club_domestic_competition_id"),
)

PLAYERS = Entity(
    "players",
    _parse_columns("""
        player_id bigint, first_name string, last_name string, country_of_citizenship string,
        current_club_id bigint, country_of_birth string, date_of_birth date, main_position string,
        sub_position string, foot string, height_in_cm bigint, market_value_in_eur bigint,
        contract_expiration_date string, name string, player_code string, city_of_birth string,
        highest_market_value_in_eur bigint, agent_name string, image_url string, url string,
        current_club_domestic_competition_id string, current_club_name string
    """),
    required=(
        "player_id",
        "first_name",
        "last_name",
        "country_of_citizenship",
        "current_club_id",
    ),
    key=("player_id",),
    defaults={
        "country_of_birth": UNKNOWN_TEXT,
        "sub_position": UNKNOWN_TEXT,
        "foot": UNKNOWN_TEXT,
        "height_in_cm": 0,
        "market_value_in_eur": 0,
        "contract_expiration_date": OPEN_ENDED,
    },
    fixes={"contract_expiration_date": utc_timestamp},
    dropped=(
        "name",
        "player_code",
        "city_of_birth",
        "highest_market_value_in_eur",
        "agent_name",
        "image_url",
        "url",
        "current_club_domestic_competition_id",
        "current_club_name",
    ),
)

TRANSFERS = Entity(
    "transfers",
    _parse_columns("""
        player_id bigint, transfer_date date, from_club_name string, to_club_name string,
        transfer_fee bigint, market_value_in_eur bigint, transfer_season string,
        from_club_id bigint, to_club_id bigint, player_name string
    """),
    required=("player_id", "transfer_date", "from_club_name", "to_club_name"),
    defaults={"transfer_fee": UNKNOWN_NUMBER, "market_value_in_eur": UNKNOWN_NUMBER},
    dropped=("transfer_season", "from_club_id", "to_club_id", "player_name"),
)

ENTITIES = (
    APPEARANCES,
    CLUB_GAMES,
    CLUBS,
    COMPETITIONS,
    GAME_EVENTS,
    GAME_LINEUPS,
    GAMES,
    PLAYER_VALUATIONS,
    PLAYERS,
    TRANSFERS,
)

# Each game has one row per club. Deduplicating on game_id alone, as CLUB_GAMES does, drops one.
CLUB_GAME_SIDES = replace(
    CLUB_GAMES, name="club_games_both_sides", key=("game_id", "club_id")
)
