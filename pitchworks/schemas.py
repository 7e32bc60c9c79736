"""Table schemas and constraints. Column order matters because CSV files are loaded by position."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
WHOLE_NUMBER = DecimalType(18, 0)
TIMESTAMP = TimestampNTZType()

# Strings are truncated to this many UTF-8 bytes on load.
MAX_TEXT_BYTES = 256


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, unique keys and required (NOT NULL) columns."""

    name: str
    schema: StructType
    keys: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    delivery_fields: tuple[StructField, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def source_schema(self) -> StructType:
        """The raw source schema, with `WHOLE_NUMBER` columns as doubles and `delivery_fields` appended."""
        fields = [
            (
                StructField(field.name, DoubleType())
                if field.dataType == WHOLE_NUMBER
                else field
            )
            for field in self.schema
        ]
        return StructType([*fields, *self.delivery_fields])


def _build_schema(*groups: tuple[str, DataType]) -> StructType:
    """Build a schema from (space-separated column names, data type) pairs."""
    return StructType(
        [StructField(name, dtype) for names, dtype in groups for name in names.split()]
    )


SIDES = ("home", "away")
SLOTS = range(1, 12)

# Match columns that contain event markup.
EVENT_KINDS = "goal shoton shotoff foulcommit card cross_stat corner possession".split()

# Odds column prefixes, one per bookmaker.
BOOKMAKERS = "b365 bw iw lb ps wh sj vc gb bs".split()

# Skill rating columns in a player snapshot.
SKILLS = """
    crossing finishing heading_accuracy short_passing volleys dribbling curve free_kick_accuracy
    long_passing ball_control acceleration sprint_speed agility reactions balance shot_power
    jumping stamina strength long_shots aggression interceptions positioning vision penalties
    marking standing_tackle sliding_tackle gk_diving gk_handling gk_kicking gk_positioning
    gk_reflexes
""".split()

# Maps each phase of play in a tactics snapshot to its three scored attributes and one class-only attribute.
TACTICS = {
    "buildupplay": (("speed", "dribbling", "passing"), "positioning"),
    "chancecreation": (("passing", "crossing", "shooting"), "positioning"),
    "defence": (("pressure", "aggression", "teamwidth"), "defenderline"),
}


def _tactics_columns() -> list[tuple[str, DataType]]:
    columns = []
    for phase, (scored_attrs, class_only_attr) in TACTICS.items():
        for attr in scored_attrs:
            columns += [(f"{phase}{attr}", INT), (f"{phase}{attr}class", TEXT)]
        columns.append((f"{phase}{class_only_attr}class", TEXT))
    return columns


def lineup_columns(side: str, axis: str = "") -> list[str]:
    """Return one side's eleven player column names, or its coordinate column names if `axis` is "x" or "y"."""
    return [f"{side}_player_{axis}{slot}" for slot in SLOTS]


PLAYER_SLOTS = lineup_columns("home") + lineup_columns("away")
COORDINATES = [
    name for axis in "xy" for side in SIDES for name in lineup_columns(side, axis)
]
ODDS = [bookmaker + result for bookmaker in BOOKMAKERS for result in "hda"]

COUNTRY = TableSpec(
    "country", _build_schema(("id", ID), ("name", TEXT)), keys=("id", "name")
)

LEAGUE = TableSpec(
    "league", _build_schema(("id country_id", ID), ("name", TEXT)), keys=("id", "name")
)

TEAM = TableSpec(
    "team",
    _build_schema(
        ("id team_api_id team_fifa_api_id", ID),
        ("team_long_name team_short_name", TEXT),
    ),
    keys=("id", "team_api_id"),
)

TEAM_ATTRIBUTES = TableSpec(
    "team_attributes",
    _build_schema(
        ("id team_fifa_api_id team_api_id", ID), ("date", TEXT), *_tactics_columns()
    ),
    keys=("id",),
)

PLAYER = TableSpec(
    "player",
    _build_schema(
        ("id player_api_id", ID),
        ("player_name", TEXT),
        ("player_fifa_api_id", ID),
        ("birthday", TEXT),
        ("height weight", WHOLE_NUMBER),
    ),
    keys=("id", "player_api_id", "player_fifa_api_id"),
)

# Raw player files, one row per CSV record. Record 1 of each file is its header.
PLAYER_RECORDS = TableSpec(
    "player_csv",
    _build_schema(
        ("record_id", ID), ("file_name", TEXT), ("record_no", INT), ("raw_record", TEXT)
    ),
)

PLAYER_ATTRIBUTES = TableSpec(
    "player_attributes",
    _build_schema(
        ("id player_fifa_api_id player_api_id", ID),
        ("date", TEXT),
        ("overall_rating potential", INT),
        ("preferred_foot attacking_work_rate defensive_work_rate", TEXT),
        (" ".join(SKILLS), INT),
    ),
    keys=("id",),
)

MATCH = TableSpec(
    "football_match",
    _build_schema(
        ("id country_id league_id", ID),
        ("season", TEXT),
        ("stage", INT),
        ("date", TEXT),
        ("match_api_id home_team_api_id away_team_api_id", ID),
        ("home_team_goal away_team_goal", INT),
        (" ".join(COORDINATES), INT),
        (" ".join(PLAYER_SLOTS), ID),
        (" ".join(EVENT_KINDS), TEXT),
        (" ".join(ODDS), WHOLE_NUMBER),
    ),
    keys=("id", "match_api_id"),
)

# Core match columns (IDs, schedule, teams and score), which also appear in match feed messages.
MATCH_CORE = MATCH.columns[:11]

MATCH_FEED = TableSpec(
    "match_feed",
    StructType(
        _build_schema(("feed_id", ID), ("received_at", TIMESTAMP)).fields
        + [MATCH.schema[name] for name in MATCH_CORE]
    ),
)

# Initial schema of the points table. The first standings run replaces it with a schema
# that has a stage column and no league_id.
POINTS = TableSpec(
    "points",
    _build_schema(
        ("league_id", ID),
        ("league_name season", TEXT),
        ("table_position", INT),
        ("team_name_stats", TEXT),
        ("w d l gf ga gd", INT),
        ("cum_points", WHOLE_NUMBER),
    ),
)

STAGING_EVENTS = TableSpec(
    "staging_events",
    _build_schema(
        ("artist auth firstname gender", TEXT),
        ("iteminsession", INT),
        ("lastname", TEXT),
        ("length", WHOLE_NUMBER),
        ("level location method page", TEXT),
        ("registration", WHOLE_NUMBER),
        ("sessionid", ID),
        ("song", TEXT),
        ("status", INT),
        ("ts", BIGINT),
        ("useragent", TEXT),
        ("userid", ID),
    ),
    delivery_fields=(StructField("log_date", DateType()),),
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    _build_schema(
        ("num_songs", INT),
        ("artist_id artist_name", TEXT),
        ("artist_latitude artist_longitude", WHOLE_NUMBER),
        ("artist_location song_id title", TEXT),
        ("duration", WHOLE_NUMBER),
        ("year", INT),
    ),
)

SONGPLAYS = TableSpec(
    "songplays",
    _build_schema(
        ("playid", TEXT),
        ("start_time", TIMESTAMP),
        ("userid", ID),
        ("level songid artistid", TEXT),
        ("sessionid", ID),
        ("location user_agent", TEXT),
    ),
    keys=("playid",),
    required=("playid", "start_time", "userid"),
)

USERS = TableSpec(
    "users",
    _build_schema(("userid", ID), ("first_name last_name gender level", TEXT)),
    keys=("userid",),
    required=("userid",),
)

SONGS = TableSpec(
    "songs",
    _build_schema(
        ("songid title artistid", TEXT), ("year", INT), ("duration", WHOLE_NUMBER)
    ),
    keys=("songid",),
    required=("songid",),
)

# Downstream consumers of the artists table depend on the misspelling "lattitude".
ARTISTS = TableSpec(
    "artists",
    _build_schema(
        ("artistid name location", TEXT), ("lattitude longitude", WHOLE_NUMBER)
    ),
    required=("artistid",),
)

TIME = TableSpec(
    "time",
    _build_schema(("start_time", TIMESTAMP), ("hour day week month year weekday", INT)),
)

FOOTBALL_EXPORTS = (
    COUNTRY,
    LEAGUE,
    MATCH,
    TEAM,
    TEAM_ATTRIBUTES,
    PLAYER,
    PLAYER_ATTRIBUTES,
)
FOOTBALL_TABLES = (*FOOTBALL_EXPORTS, POINTS)
LISTENING_EXPORTS = (STAGING_EVENTS, STAGING_SONGS)
LISTENING_TABLES = (*LISTENING_EXPORTS, SONGPLAYS, USERS, SONGS, ARTISTS, TIME)

# Tables that a source folder may contain, keyed by name.
SOURCE_TABLES = {
    spec.name: spec
    for spec in (*FOOTBALL_EXPORTS, MATCH_FEED, PLAYER_RECORDS, *LISTENING_EXPORTS)
}
