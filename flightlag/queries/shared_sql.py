"""DuckDB SQL fragments shared by multiple queries."""

from flightlag.schemas import (
    CLEAN_SCHEMA,
    CODE_COLUMNS,
    RECORD_NUMERIC_SCHEMA,
    REPORT_SCHEMA,
)

# Raw reports with NaN converted to null.
NORMALIZED_REPORTS = "SELECT {} FROM flight_reports".format(
    ", ".join(
        (
            f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}"
            if data_type == "double"
            else name
        )
        for name, data_type in REPORT_SCHEMA.items()
    )
)

# Deduplicated reports at each flight's latest `filed_at`, with NaN converted to null.
LATEST_FILINGS = NORMALIZED_REPORTS.replace(
    "FROM flight_reports",
    """FROM (
        SELECT DISTINCT * FROM flight_reports
        QUALIFY filed_at = max(filed_at) OVER (PARTITION BY flight_id)
    )""",
)

IS_COMPLETE = " AND ".join(
    f"{name} IS NOT NULL" + (f" AND NOT isnan({name})" if data_type == "double" else "")
    for name, data_type in CLEAN_SCHEMA.items()
    if name not in ("DepDelay", "ArrDelay")
)

DAY_NAME = """CASE WHEN DayOfWeek BETWEEN 1 AND 7
    THEN dayname(DATE '2023-12-31' + CAST(DayOfWeek AS INT)) END"""


def hhmm_to_minutes_sql(hhmm: str) -> str:
    """Return SQL that converts an HHMM column to minutes since midnight."""
    return f"(60 * floor({hhmm} / 100) + {hhmm} % 100)"


def wrap_delay_sql(delay: str) -> str:
    """Return SQL that shifts a delay by whole days into [-720, 720) minutes."""
    return f"({delay} - 1440 * floor(({delay} + 720) / 1440))"


def time_of_day_sql(hour: str) -> str:
    """Return SQL that maps an hour to its six-hour time-of-day bucket (0-3)."""
    return f"CASE WHEN {hour} < 6 THEN 0 WHEN {hour} < 12 THEN 1 WHEN {hour} < 18 THEN 2 ELSE 3 END"


def clean_reports_sql(relation: str) -> str:
    """Return a query that builds the clean table from the raw reports in `relation`."""
    conversions = {
        "CRSDepTime": f"CAST({hhmm_to_minutes_sql('r.CRSDepTime')} AS BIGINT)",
        "CRSArrTime": f"CAST({hhmm_to_minutes_sql('r.CRSArrTime')} AS BIGINT)",
        "DepTime": hhmm_to_minutes_sql("r.DepTime"),
        "ArrTime": hhmm_to_minutes_sql("r.ArrTime"),
        "DepDelay": f"{hhmm_to_minutes_sql('r.DepTime')} - {hhmm_to_minutes_sql('r.CRSDepTime')}",
        "ArrDelay": f"{hhmm_to_minutes_sql('r.ArrTime')} - {hhmm_to_minutes_sql('r.CRSArrTime')}",
    }
    columns = ", ".join(
        f"{conversions.get(name, name)} AS {name}" for name in CLEAN_SCHEMA
    )
    return f"SELECT {columns} FROM (SELECT DISTINCT * FROM {relation} WHERE {IS_COMPLETE}) r"


def matches_type_sql(text: str, data_type: str) -> str:
    """Return a predicate that checks whether a raw CSV field is a valid `data_type` value."""
    date_pattern = r"\d{4}-\d\d-\d\d"
    pattern = {
        "int": r"-?\d+",
        "bigint": r"-?\d+",
        "double": r"-?\d+(\.\d+)?|NaN",
        "date": date_pattern,
        "timestamp": date_pattern + r"T([01]\d|2[0-3]):\d\d:\d\dZ",
    }[data_type]
    in_range = f"TRY_CAST({text} AS {data_type}) IS NOT NULL"
    return f"(regexp_full_match({text}, '{pattern}') AND {in_range})"


_FIRST_INVALID_COLUMN = " ".join(
    f"WHEN fields[{position}] IS NOT NULL AND NOT {matches_type_sql(f'fields[{position}]', data_type)} THEN '{name}'"
    for position, (name, data_type) in enumerate(REPORT_SCHEMA.items(), start=1)
    if data_type != "string"
)

# Raw CSV lines with their parsed fields, first invalid column and rejection reason (null if valid).
CLASSIFIED_LINES = f"""
    WITH cut AS (
        SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS raw
        FROM flight_csv_lines
    ), split AS (
        SELECT *,
            len(raw) = 120 AND array_to_string(raw, ',') = line_text AS well_formed,
            list_transform(raw, lambda f: nullif(
                CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS fields
        FROM cut
    ), checked AS (SELECT *, CASE {_FIRST_INVALID_COLUMN} END AS misfit FROM split)
    SELECT *, CASE
        WHEN line_text = '' THEN 'empty'
        WHEN starts_with(line_text, 'flight_id,') THEN 'header'
        WHEN NOT well_formed THEN 'field_count'
        WHEN misfit IS NOT NULL THEN 'bad_value' END AS reason
    FROM checked
"""


def _parse_double_sql(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"""


def _numeric_field_sql(name: str, data_type: str) -> str:
    text = f"json_extract_string(body, '$.{name}')"
    number = (
        f"CASE WHEN coalesce({text}, '') = '' THEN 0 ELSE {_parse_double_sql(text)} END"
    )
    return f"TRY_CAST(trunc({number}) AS INT)" if data_type == "int" else number


# All decoded messages with an `is_valid` flag. Record fields are only meaningful for valid messages.
DECODED_MESSAGES = f"""
    WITH objects AS (
        SELECT *, CASE WHEN json_valid(payload) THEN
            CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
        FROM flight_messages
    ), typed AS (
        SELECT *,
            {", ".join(f"{_numeric_field_sql(n, data_type)} AS {n}" for n, data_type in RECORD_NUMERIC_SCHEMA.items())},
            {", ".join(f"coalesce(json_extract_string(body, '$.{c}'), '') AS {c}" for c in CODE_COLUMNS)},
            TRY_CAST(regexp_extract(json_extract_string(body, '$.flight_id'), '^[0-9]+$') AS BIGINT)
                AS flight_id,
            {_parse_double_sql("json_extract_string(body, '$.ArrDelay')")} AS ArrDelay
        FROM objects
    ), checked AS (
        SELECT *, CASE {" ".join(f"WHEN {n} IS NULL THEN '{n}'" for n in RECORD_NUMERIC_SCHEMA)} END
            AS field_name
        FROM typed
    )
    SELECT *, body IS NOT NULL AND field_name IS NULL AS is_valid FROM checked
"""

VALID_RECORDS = f"SELECT * FROM ({DECODED_MESSAGES}) WHERE is_valid"

_FEATURE_NAMES = (
    "Month",
    "DayOfWeek",
    "CRSDepTime",
    "Distance",
    "DepDelay",
    "hour",
    *CODE_COLUMNS,
)
INDEX_COLUMNS = ", ".join(f"{name}_idx" for name in CODE_COLUMNS)
SCALED_COLUMNS = ", ".join(f"{name}_scaled" for name in _FEATURE_NAMES)


def saved_features_sql(query: str) -> str:
    """Extend `query` with the hour, category indexes and scaled features from the saved transform."""

    def lookup_sql(column: str, name: str) -> str:
        return f"(SELECT {column} FROM saved_features WHERE feature = '{name}')"

    index_exprs = ", ".join(
        f"""CAST(coalesce(list_position({lookup_sql("labels", name)}, {name}) - 1,
            len({lookup_sql("labels", name)})) AS DOUBLE) AS {name}_idx"""
        for name in CODE_COLUMNS
    )
    scaled_exprs = ", ".join(
        f"""coalesce({f"{name}_idx" if name in CODE_COLUMNS else name}
            / nullif({lookup_sql("divisor", name)}, 0), 0) AS {name}_scaled"""
        for name in _FEATURE_NAMES
    )
    hour_expr = "CAST(floor(CRSDepTime / 100) AS BIGINT) AS hour"
    return f"SELECT *, {scaled_exprs} FROM (SELECT *, {hour_expr}, {index_exprs} FROM ({query}))"


def fitted_features_sql(fit_query: str, transform_query: str) -> str:
    """Extend `transform_query` with category indexes and scaled features fitted on `fit_query`."""
    rank_ctes = ", ".join(
        f"""{name}_ranks AS (
            SELECT {name} AS code, row_number() OVER (ORDER BY count(*) DESC, {name}) - 1 AS idx
            FROM ({fit_query}) WHERE {name} IS NOT NULL GROUP BY {name})"""
        for name in CODE_COLUMNS
    )
    index_exprs = ", ".join(
        f"""CAST(coalesce((SELECT idx FROM {name}_ranks WHERE code = {name}),
            (SELECT count(*) FROM {name}_ranks)) AS DOUBLE) AS {name}_idx"""
        for name in CODE_COLUMNS
    )
    input_columns = {
        name: f"{name}_idx" if name in CODE_COLUMNS else name for name in _FEATURE_NAMES
    }
    scaled_exprs = ", ".join(
        f"coalesce({column} / nullif((SELECT stddev_samp({column}) FROM fit), 0), 0) AS {name}_scaled"
        for name, column in input_columns.items()
    )
    select_indexed = f"SELECT *, floor(CRSDepTime / 100) AS hour, {index_exprs} FROM"
    return f"""
        WITH {rank_ctes}, fit AS ({select_indexed} ({fit_query}))
        SELECT *, {scaled_exprs} FROM ({select_indexed} ({transform_query}))
    """


def tree_scores(query: str) -> str:
    """Return CTEs that number the rows of `query` (``inputs``) and score them per tree (``leaves``)."""
    step_template = """
        SELECT row_no, x, w.tree_id, CASE WHEN slot = -1 THEN w.pos
            WHEN x[slot + 1] <= threshold THEN left_pos ELSE right_pos END AS pos
        FROM ({}) w JOIN nodes USING (tree_id, pos)
    """
    traversal = "SELECT row_no, x, tree_id, 0 AS pos FROM inputs, saved_trees"
    for _ in range(6):
        traversal = step_template.format(traversal)
    return f"""
        inputs AS MATERIALIZED (
            SELECT *, row_number() OVER () AS row_no, [{SCALED_COLUMNS}] AS x
            FROM ({saved_features_sql(query)})
        ), nodes AS MATERIALIZED (
            SELECT tree_id, weight, generate_subscripts(nodes, 1) - 1 AS pos,
                unnest(nodes, recursive := true)
            FROM saved_trees
        ), leaves AS (
            SELECT row_no, tree_id, weight * score AS score
            FROM ({traversal}) JOIN nodes USING (tree_id, pos)
        )
    """


def score_sql(query: str) -> str:
    """Extend `query` with the saved model's margin, probability and prediction."""
    return f"""
        WITH {tree_scores(query)},
        margins AS (SELECT row_no, sum(score) AS margin FROM leaves GROUP BY row_no)
        SELECT *, 1 / (1 + exp(-2 * margin)) AS probability,
            CAST(margin > 0 AS DOUBLE) AS prediction
        FROM inputs JOIN margins USING (row_no)
    """


def confusion_counts_sql(actual: str, predicted: str) -> str:
    """Return aggregate expressions for the four confusion matrix counts."""
    return f"""
        count(*) FILTER (({actual}) AND ({predicted})) AS tp,
        count(*) FILTER (NOT ({actual}) AND ({predicted})) AS fp,
        count(*) FILTER (({actual}) AND NOT ({predicted})) AS fn,
        count(*) FILTER (NOT ({actual}) AND NOT ({predicted})) AS tn
    """
