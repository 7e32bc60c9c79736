"""Expected results of the load and maintenance jobs, as DuckDB SQL over the source tables."""

from __future__ import annotations

from pitchworks.functions.expected_sql import has_text, loaded_text
from pitchworks.listening.queries_sql import STAR_CTES
from pitchworks.schemas import (
    ID,
    PLAYER,
    SONGPLAYS,
    TEXT,
    USERS,
    WHOLE_NUMBER,
    TableSpec,
)

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_CSV_RECORD_PATTERN = "^" + ",".join([_CSV_FIELD_PATTERN] * len(PLAYER.columns)) + "$"
_RAW_FIELDS_SQL = ", ".join(
    f"regexp_extract(raw_record, '{_CSV_RECORD_PATTERN}', {index + 1})"
    for index in range(len(PLAYER.columns))
)

_PARSERS = {
    TEXT: loaded_text,
    ID: r"try_cast(regexp_extract({}, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT)".format,
    WHOLE_NUMBER: r"try_cast(regexp_extract({}, '^\s*([+-]?\d+(\.\d+)?)\s*$', 1) AS DECIMAL(18, 0))".format,
}
_FIELDS = [
    (field, f"fields[{index}]") for index, field in enumerate(PLAYER.schema, start=1)
]
_PARSED_VALUES_SQL = ", ".join(
    f"{_PARSERS[field.dataType](raw_expr)} AS {field.name}"
    for field, raw_expr in _FIELDS
)
_PARSE_ERROR_CASES_SQL = " ".join(
    f"WHEN {field.name} IS NULL AND {has_text(raw_expr)} THEN '{field.name}'"
    for field, raw_expr in _FIELDS
)

# Every data record with its parsed values, plus the rejection reason and column if it is invalid.
VALIDATED_RECORDS = f"""
    (SELECT *, {_PARSED_VALUES_SQL}, CASE {_PARSE_ERROR_CASES_SQL} END AS column_name,
            CASE WHEN NOT regexp_matches(raw_record, '{_CSV_RECORD_PATTERN}') THEN 'field_count'
                 WHEN column_name IS NOT NULL THEN 'bad_number' END AS reason
     FROM (SELECT *, [if(field[1] = '"', replace(field[2:-2], '""', '"'), field) FOR field IN found] AS fields
           FROM (SELECT *, [{_RAW_FIELDS_SQL}] AS found
                 FROM player_csv WHERE record_no <> 1)))"""

CSV_REJECT_REPORT = f"""
    SELECT file_name, record_no, reason, column_name, raw_record
    FROM {VALIDATED_RECORDS} WHERE reason IS NOT NULL"""

COMPACT_EVENT_LOG = """
    SELECT date_trunc('month', epoch_ms(ts))::DATE AS month, count(*) AS row_count,
           count(DISTINCT e) AS distinct_rows, count(DISTINCT log_date) AS log_dates, 1::BIGINT AS files
    FROM staging_events e GROUP BY 1"""


def _build_load_attempt_sql(
    load_no: int, spec: TableSpec, reload: bool, query: str
) -> str:
    """Build SQL that summarizes one load's input rows. Columns missing from the query are null."""
    byte_lengths = [
        f"coalesce(strlen({field.name}), 0)"
        for field in spec.schema
        if field.dataType == TEXT
    ]
    violation_conditions = [
        *(f"{name} IS NULL" for name in spec.required),
        *(f"{length} > 256" for length in byte_lengths),
    ]
    null_flags = [f"({name} IS NULL)::INTEGER" for name in spec.columns]
    return f"""
        SELECT {load_no} AS load_no, '{spec.name}' AS table_name, {reload} AS reload, count(*) AS offered,
               count(*) FILTER ({" OR ".join(violation_conditions)}) AS violations,
               sum({" + ".join(null_flags)}) AS null_cells, sum({" + ".join(byte_lengths)}) AS text_bytes
        FROM ({query} UNION ALL BY NAME FROM {spec.name} WHERE false)"""


_KNOWN_USERS = "userid FROM staging_events WHERE userid IS NOT NULL"
_LOAD_ATTEMPTS = [
    _build_load_attempt_sql(1, SONGPLAYS, True, "FROM songplays"),
    _build_load_attempt_sql(2, SONGPLAYS, True, "FROM all_songplays"),
    _build_load_attempt_sql(3, USERS, False, "FROM users"),
    _build_load_attempt_sql(4, USERS, False, f"SELECT DISTINCT level, {_KNOWN_USERS}"),
    _build_load_attempt_sql(
        5, USERS, False, f"SELECT DISTINCT lastname AS last_name, {_KNOWN_USERS}"
    ),
    _build_load_attempt_sql(6, USERS, True, "FROM users"),
]

DECLARED_SQL_LOADS = f"""
    WITH {STAR_CTES},
    offers AS (
        SELECT *, violations = 0 AS accepted,
               count(*) FILTER (reload AND violations = 0) OVER (PARTITION BY table_name ORDER BY load_no) AS era
        FROM ({" UNION ALL ".join(_LOAD_ATTEMPTS)}))
    SELECT load_no, table_name, offered, violations, accepted,
           coalesce(sum(offered) FILTER (accepted) OVER so_far, 0)::BIGINT AS row_count,
           coalesce(sum(null_cells) FILTER (accepted) OVER so_far, 0)::BIGINT AS null_cells,
           coalesce(sum(text_bytes) FILTER (accepted) OVER so_far, 0)::BIGINT AS text_bytes
    FROM offers WINDOW so_far AS (PARTITION BY table_name, era ORDER BY load_no)"""
