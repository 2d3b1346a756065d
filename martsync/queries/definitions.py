"""Shared DuckDB fragments for the queries' reference SQL."""

from __future__ import annotations

from martsync.schema import SALES

KEY_COLUMNS = ", ".join(SALES.key)
CONTENT_COLUMNS = ", ".join(SALES.content.names)
STORED_COLUMNS = ", ".join(SALES.stored.names)
LOADED_AT = "TIMESTAMP '2025-03-31 05:15:00'"
MONTH = "(year(sold_at) * 100 + month(sold_at))::INT"
LINE_KEY = (
    "concat_ws('_', ifnull(account_id, ''), ifnull(document_id, 0), ifnull(line_id, 0))"
)
NUMBER_TEMPLATE = "coalesce(nullif({0}::DOUBLE, 'NaN'::DOUBLE), 0)"
COST = NUMBER_TEMPLATE.format(
    f"({NUMBER_TEMPLATE.format('unit_cost')} + {NUMBER_TEMPLATE.format('cost_total')})"
)
MEASURE_COLUMNS = ["quantity", "unit_price", "unit_cost", "price_total", "cost_total"]
TEXT_COLUMNS = [
    "doc_number",
    "account_id",
    "account_name",
    "item_code",
    "item_title",
    "doc_url",
]
ID_COLUMNS = ["line_id", "document_id", "client_id", "employee_id"]
FLAG_COLUMNS = ["is_main", "status"]


def format_columns(template: str, columns: list[str], separator: str = ", ") -> str:
    """Format ``template`` with each column name as ``{0}`` and join the results."""
    return separator.join(template.format(name) for name in columns)


def exceeds_tolerance(source: str, target: str, abs_tolerance: str = "0.01") -> str:
    """Build a predicate for whether the ``source`` value is outside the tolerance around ``target``."""
    return f"({source} != {target} AND (isinf({target}) OR abs({source} - {target}) > {abs_tolerance}::DOUBLE + 1e-9 * abs({target})))"


def cast_amount(column: str) -> str:
    return f"(CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DECIMAL(38,4) ELSE 0 END)"


def fill_null_keys(table: str) -> str:
    """Build a subquery that fills null key columns in ``table`` with the target's defaults."""
    return f"""(SELECT * REPLACE (coalesce(account_id, '') AS account_id,
        coalesce(document_id, 0) AS document_id, coalesce(line_id, 0) AS line_id) FROM {table})"""


def snapshot(join_type: str = "LEFT") -> str:
    return f"(SELECT {CONTENT_COLUMNS}, updated_at FROM source_lines {join_type} JOIN shop_accounts USING (account_id))"


IS_VALID_ROW = f"sold_at IS NOT NULL AND {format_columns('coalesce({0}, 0) >= 0', ID_COLUMNS + FLAG_COLUMNS, ' AND ')}"


def loadable(join_type: str = "LEFT", source: str = "source_lines") -> str:
    """Build a subquery of valid source rows, joined to accounts and cast to the target types."""
    return f"""(
    SELECT * REPLACE (
        date_trunc('second', sold_at) AS sold_at,
        {format_columns("coalesce({0}, '') AS {0}", TEXT_COLUMNS)},
        {format_columns("coalesce({0}, 0) AS {0}", ID_COLUMNS)},
        {format_columns("coalesce({0}, 0)::SMALLINT AS {0}", FLAG_COLUMNS)},
        {format_columns("coalesce({0}, 0)::DOUBLE AS {0}", MEASURE_COLUMNS)})
    FROM (FROM {source} {join_type} JOIN shop_accounts USING (account_id))
    WHERE {IS_VALID_ROW})"""


def cost_pairs(source: str = "s", target: str = "mart_lines") -> str:
    """Build a subquery that joins source costs (``x``) to target costs (``y``) on the key columns."""
    return f"""(
    FROM (SELECT {KEY_COLUMNS}, {COST} AS x FROM {source})
    JOIN (SELECT {KEY_COLUMNS}, {COST} AS y FROM {target}) USING ({KEY_COLUMNS}))"""


def changed_keys(source: str = "s", target: str = "mart_lines") -> str:
    return f"""(
    SELECT {KEY_COLUMNS}, max(if(x = y, 0, abs(x - y))) AS max_gap FROM {cost_pairs(source, target)}
    GROUP BY ALL HAVING bool_or({exceeds_tolerance("x", "y")}))"""


def anti_join(left: str, right: str) -> str:
    return f"(FROM {left} ANTI JOIN {right} USING ({KEY_COLUMNS}))"


def semi_join(left: str, right: str) -> str:
    return f"(FROM {left} SEMI JOIN {right} USING ({KEY_COLUMNS}))"


def build_target(
    retained_rows: str, inserted_rows: str | None = None, loaded_at: str = LOADED_AT
) -> str:
    """Build a query for the target table: ``retained_rows`` plus ``inserted_rows`` with a new load timestamp."""
    union_clause = (
        f"UNION ALL SELECT {CONTENT_COLUMNS}, {loaded_at} FROM {inserted_rows}"
        if inserted_rows
        else ""
    )
    return f"SELECT *, {MONTH} AS sale_month FROM (SELECT {STORED_COLUMNS} FROM {retained_rows} {union_clause})"


EMPTY_TARGET = f"(SELECT *, {LOADED_AT} AS created_at FROM s WHERE false)"
WITH_SOURCE = f"WITH s AS {loadable()}"
WITH_INNER_JOINED_SOURCE = f"WITH s AS {loadable('INNER')}"
WITH_CHANGES = f"{WITH_SOURCE}, changed AS {changed_keys()}"


def is_number(column: str) -> str:
    return rf"regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"


def parse_number(column: str, sql_type: str = "DECIMAL(38,18)") -> str:
    return f"if({is_number(column)}, try_cast(trim({column}, ' ') AS {sql_type}), 0)"


def is_text_in_range(column: str, unsigned: bool = False) -> str:
    """Build a predicate for whether an ID or flag string converts to an integer in the target range."""
    number = parse_number(column)
    max_value = 255 if column in FLAG_COLUMNS else 2 ** (64 if unsigned else 63) - 1
    return f"coalesce({number} BETWEEN 0 AND {max_value} AND {number} = floor({number}), false)"


def text_whole(column: str, unsigned: bool = False) -> str:
    sql_type = (
        "SMALLINT"
        if column in FLAG_COLUMNS
        else "DECIMAL(20,0)" if unsigned else "BIGINT"
    )
    return f"if({is_text_in_range(column, unsigned)}, try_cast({parse_number(column)} AS {sql_type}), NULL) AS {column}"


_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
PARSED_TIMESTAMP = f"""if(regexp_full_match(sold_at, '{_DATE_PATTERN}|{_TIMESTAMP_PATTERN}') AND sold_at NOT LIKE '0000%',
    try_cast(sold_at[:19] AS TIMESTAMP), NULL)"""


def is_valid_text_row(unsigned: bool = False) -> str:
    return " AND ".join(
        [
            f"{PARSED_TIMESTAMP} IS NOT NULL",
            *(is_text_in_range(name, unsigned) for name in ID_COLUMNS + FLAG_COLUMNS),
        ]
    )


def parse_text_extract(unsigned: bool = False) -> str:
    """Build a subquery of valid rows from the text extract, cast to the target types."""
    return f"""(
    SELECT * REPLACE (
        {PARSED_TIMESTAMP} AS sold_at,
        {format_columns("coalesce({0}, '') AS {0}", TEXT_COLUMNS)},
        {", ".join(text_whole(name, unsigned) for name in ID_COLUMNS + FLAG_COLUMNS)},
        {", ".join(f"{parse_number(name, 'DOUBLE')} AS {name}" for name in MEASURE_COLUMNS)})
    FROM (FROM staged_text WHERE {is_valid_text_row(unsigned)}))"""


TEXT_STORABLE = is_valid_text_row()
PARSED_TEXT = parse_text_extract()

SYNC_MODES = rf"""(
    WITH stated AS (
        SELECT *, if(json_valid(state_json), state_json, '{{}}') ->> '$.last_resync_date' AS stated
        FROM sync_control),
    parsed AS (
        SELECT *,
            try_cast(regexp_extract(stated, '^({_TIMESTAMP_PATTERN}|{_DATE_PATTERN})(Z|[+-]\d\d(:?\d\d)*)?$', 1) AS TIMESTAMP) AS parsed
        FROM stated)
    SELECT *,
        coalesce(parsed, run_ts - INTERVAL 30 DAY) AS last_resync,
        parsed IS NOT NULL AS state_valid,
        floor((epoch_us(run_ts) - epoch_us(last_resync)) / 86400e6)::BIGINT AS days_since,
        CASE WHEN force_full THEN 'forced' WHEN day(run_ts) = 1 THEN 'first_of_month'
            WHEN days_since >= 30 THEN 'stale' ELSE 'none' END AS reason,
        if(reason = 'none', 'incremental', 'full') AS sync_mode
    FROM parsed)"""

# Symmetric difference of source and target rows, accounting for duplicates.
UNMATCHED = f"""(
    (SELECT {CONTENT_COLUMNS} FROM s EXCEPT ALL SELECT {CONTENT_COLUMNS} FROM mart_lines)
    UNION ALL
    (SELECT {CONTENT_COLUMNS} FROM mart_lines EXCEPT ALL SELECT {CONTENT_COLUMNS} FROM s))"""
