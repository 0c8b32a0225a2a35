"""SQL fragments shared by the DuckDB queries. Output timestamps are timezone-naive UTC."""

_SEPARATORS = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

POSITIVE_WORDS = "['good', 'great', 'love', 'excellent', 'happy']"
TOXIC_WORDS = "['hate', 'stupid', 'idiot', 'worst']"

TOKENS = (
    f"list_distinct(string_split_regex(lower(coalesce(text, '')), '{_SEPARATORS}'))"
)
SENTIMENT = f"least(len(list_intersect({TOKENS}, {POSITIVE_WORDS})) / 3, 1)"
TOXICITY = f"least(len(list_intersect({TOKENS}, {TOXIC_WORDS})) / 2, 1)"
SCORES = f"{SENTIMENT} AS sentiment, {TOXICITY} AS toxicity"

HAS_TEXT = "trim(text, ' ') <> ''"
CLEAN_TEXT = r"regexp_replace(lower(trim(text, ' ')), '\\s+', ' ', 'g')"
LANGUAGE = "coalesce(nullif(lower(language), ''), 'und')"
TASK_TYPE = "CASE WHEN length(text) < 32 THEN 'light' WHEN length(text) < 280 THEN 'standard' ELSE 'heavy' END"
ISO_CREATED_AT = "replace(strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')"
AFTER_INITIAL_CURSOR = "(created_at, id) > (TIMESTAMP '1970-01-01', 0)"


def to_utc(column: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({column}))"


def five_minute_window_start(column: str) -> str:
    """Return SQL for the start of the five-minute dashboard window containing a timestamp."""
    return f"time_bucket(INTERVAL 5 MINUTE, {column})"


def cleaned(relation: str) -> str:
    """Return a subquery that drops rows with null or blank text and normalizes the remaining text."""
    return f"(SELECT * REPLACE ({CLEAN_TEXT} AS text) FROM {relation} WHERE {HAS_TEXT})"


def embedded(relation: str) -> str:
    """Return a subquery that adds the byte-fold `embedding` of each row's text."""
    return f"""(
        SELECT * EXCLUDE (weights, sums, norm), list_transform(sums, lambda s: (s / norm)::FLOAT) AS embedding
        FROM (SELECT *, sqrt(list_dot_product(sums, sums)) + 13 * 1e-6 AS norm FROM (
            SELECT *, list_transform(
                range(1, 65), lambda j: coalesce(list_sum(list_slice(weights, j, len(weights), 64)), 0)::DOUBLE
            ) AS sums
            FROM (
                SELECT *, list_transform(
                    regexp_extract_all(hex(encode(coalesce(text, ''))), '..'), lambda byte: ('0x' || byte)::INT % 13
                ) AS weights
                FROM {relation}
            )
        ))
    )"""


def header(name: str) -> str:
    """Return SQL that decodes the last message header with the given name as a string."""
    return f"decode(list_filter(headers, lambda entry: entry.key = '{name}')[-1].value)"


def json_object(column: str) -> str:
    """Return SQL that yields the column value if it is a JSON object, otherwise null."""
    return f"CASE WHEN json_valid({column}) THEN CASE WHEN json_type({column}) = 'OBJECT' THEN {column} END END"


def typed_field(name: str, json_types: str, sql_type: str) -> str:
    """Return SQL that casts a `body` field to `sql_type`, or yields null if its type is not in `json_types`."""
    return f"CASE WHEN json_type(body, '{name}') IN ({json_types}) THEN TRY_CAST(body ->> '{name}' AS {sql_type}) END"


def integer_field(name: str) -> str:
    """Return SQL that extracts a 64-bit integer field from `body`."""
    return typed_field(name, "'BIGINT', 'UBIGINT'", "BIGINT")


def string_field(name: str) -> str:
    """Return SQL that extracts a string field from `body`."""
    return typed_field(name, "'VARCHAR'", "VARCHAR")


def parse_iso_timestamp(expr: str) -> str:
    """Return SQL that parses an ISO-8601 string as a timestamp, or yields null if it is invalid."""
    datetime_pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
    expr = rf"regexp_replace({expr}, '(T\d\d:\d\d)($|[Z+-])', '\1:00\2')"
    return rf"""CASE
        WHEN regexp_full_match({expr}, '{datetime_pattern}') THEN TRY_CAST({expr} AS TIMESTAMP)
        WHEN regexp_full_match({expr}, '{datetime_pattern}(Z|[+-]\d\d(:?\d\d)?)')
            THEN {to_utc(f"TRY_CAST({expr} AS TIMESTAMPTZ)")}
    END"""


def parse_messages(table: str) -> str:
    """Return a subquery of a topic's messages, with `body` set to the value if it is a JSON object."""
    return f"(SELECT * REPLACE ({to_utc('msg_time')} AS msg_time), {json_object('msg_value')} AS body FROM {table})"


COMMENTS = f"(SELECT * REPLACE ({to_utc('created_at')} AS created_at), id AS comment_id FROM source_comments)"

CLEAN_COMMENTS = f"(SELECT * REPLACE ({LANGUAGE} AS language), {TASK_TYPE} AS task_type FROM {cleaned(COMMENTS)})"

RAW = f"""(
    SELECT *, {integer_field("comment_id")} AS comment_id, {integer_field("user_id")} AS user_id,
           body ->> 'text' AS text, body ->> 'language' AS language, body ->> 'created_at' AS created_at,
           comment_id IS NOT NULL AND (user_id IS NOT NULL OR (body ->> 'user_id') IS NULL) AS is_valid
    FROM {parse_messages("raw_messages")}
)"""

VALID_RAW = f"(SELECT * FROM {RAW} WHERE is_valid)"

TASKS = f"""(
    SELECT *, {integer_field("comment_id")} AS comment_id, {string_field("text")} AS text
    FROM {parse_messages("task_messages")}
)"""

VALID_TASKS = (
    f"(SELECT * FROM {TASKS} WHERE comment_id IS NOT NULL AND text IS NOT NULL)"
)

_NUMERIC_TYPES = "'BIGINT', 'UBIGINT', 'DOUBLE'"

PARSED_RESULTS = f"""(
    SELECT *, {integer_field("comment_id")} AS comment_id, {string_field("model_version")} AS model_version,
           {typed_field("sentiment", _NUMERIC_TYPES, "DOUBLE")} AS sentiment,
           {typed_field("toxicity", _NUMERIC_TYPES, "DOUBLE")} AS toxicity,
           TRY_CAST(body -> 'embedding' AS FLOAT[]) AS embedding,
           {parse_iso_timestamp("(body ->> 'processed_at')")} AS processed_at,
           CASE WHEN body IS NULL THEN 'malformed'
                WHEN comment_id IS NULL THEN 'bad_comment_id'
                WHEN coalesce(model_version, '') = '' THEN 'bad_model_version'
                WHEN (sentiment BETWEEN 0 AND 1 AND toxicity BETWEEN 0 AND 1) IS NOT TRUE THEN 'bad_score'
                WHEN processed_at IS NULL THEN 'bad_processed_at'
                WHEN json_type(body, 'embedding') NOT IN ('NULL', 'ARRAY')
                     OR NOT list_has_all([{_NUMERIC_TYPES}], json_type(body, '$.embedding[*]')) THEN 'bad_embedding'
           END AS reason
    FROM {parse_messages("result_messages")}
)"""

VALID_RESULTS = (
    f"(SELECT *, processed_at::DATE AS dt FROM {PARSED_RESULTS} WHERE reason IS NULL)"
)

STORED_RESULTS = f"""(
    SELECT * REPLACE ({to_utc("processed_at")} AS processed_at), {to_utc("processed_at")}::DATE AS dt FROM stored_results
)"""

LATEST_RESULTS = f"""(
    SELECT * FROM {STORED_RESULTS}
    QUALIFY row_number() OVER (PARTITION BY comment_id, model_version ORDER BY processed_at DESC) = 1
)"""

CHANGES = f"""(
    SELECT DISTINCT comment_id, lsn, op, {to_utc("committed_at")} AS committed_at, after_row.user_id, after_row.text,
           {to_utc("after_row.created_at")} AS created_at, after_row.language, after_row.metadata
    FROM comment_changes
    WHERE op = 'd' OR (op IN ('c', 'r', 'u') AND after_row IS NOT NULL)
)"""

LATEST_CHANGES = (
    f"(SELECT * FROM {CHANGES} QUALIFY lsn = max(lsn) OVER (PARTITION BY comment_id))"
)


def join_comments_sql(results: str) -> str:
    """Return a subquery left-joining results to comments, adding `language`, `user_id`, `text` and `comment_found`."""
    return f"""(
        SELECT result.*, {LANGUAGE} AS language, user_id, text, id IS NOT NULL AS comment_found
        FROM {results} AS result LEFT JOIN source_comments ON id = result.comment_id
    )"""
