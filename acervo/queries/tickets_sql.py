"""DuckDB SQL equivalents of the ticket file queries."""

from acervo.operators.tickets import ARGUMENTS_PATH, FIELDS, PASSAGE_TEMPLATE


def _typed_json_value(document: str, path: str, *json_types: str) -> str:
    predicate = " OR ".join(
        f"json_type({document}, '{path}') = '{name}'" for name in json_types
    )
    return f"CASE WHEN {predicate} THEN {document} ->> '{path}' END"


def _token_count(field: str) -> str:
    count = _typed_json_value(
        "envelope", f"$.response.body.usage.{field}", "BIGINT", "UBIGINT"
    )
    return f"coalesce(({count})::BIGINT, 0)"


_PASSAGE = (
    "'"
    + PASSAGE_TEMPLATE.format(**{name: f"' || {name} || '" for name in FIELDS})
    + "'"
)

_TICKETS = f"""
WITH envelopes AS (
    SELECT *, try_cast(raw_json AS JSON) AS envelope
    FROM ticket_files WHERE source_file LIKE '%.json'
),
calls AS (SELECT *, {_typed_json_value("envelope", ARGUMENTS_PATH, "VARCHAR")} AS arguments FROM envelopes),
summaries AS (
    SELECT *, {_typed_json_value("try_cast(arguments AS JSON)", "$", "OBJECT")} AS summary FROM calls
)
SELECT
    *,
    make_timestamp(epoch_us(modified_at))::DATE AS day,
    summary IS NOT NULL AS parsed,
    {", ".join(f"summary ->> '{name}' AS {name}" for name in FIELDS)},
    [key FOR key IN {list(FIELDS)} IF NOT json_exists(summary, key)][1] AS missing,
    [
        key FOR key IN {list(FIELDS)}
        IF json_extract(summary, key)::VARCHAR IN ('null', '""', '0', '0.0', 'false', '[]', '{{}}')
    ][1] AS empty,
    CASE WHEN parsed AND coalesce(missing, empty) IS NULL THEN {_PASSAGE} END AS texto
FROM summaries
"""

TICKET_FIELDS = f"SELECT source_file, parsed, {', '.join(FIELDS)} FROM ({_TICKETS})"

PASSAGES = f"SELECT source_file, texto FROM ({_TICKETS})"

PASSAGE_LENGTHS = f"""
SELECT
    count(texto) AS n_texts,
    count(*) - n_texts AS n_missing,
    round_even(avg(length(texto)), 0)::BIGINT AS avg_chars
FROM ({_TICKETS})
"""

REJECTED_TICKETS = f"""
SELECT
    source_file,
    CASE
        WHEN json_type(envelope) IS DISTINCT FROM 'OBJECT' THEN 'bad_file'
        WHEN arguments IS NULL THEN 'no_call'
        WHEN NOT parsed THEN 'bad_arguments'
        WHEN missing IS NOT NULL THEN 'missing_field'
        ELSE 'empty_field'
    END AS reason,
    coalesce(missing, empty) AS field
FROM ({_TICKETS}) WHERE texto IS NULL
"""

WEEKLY_STATUSES = rf"""
SELECT *, n_files / sum(n_files) OVER (PARTITION BY week_start) AS share FROM (
    SELECT
        date_trunc('week', day)::DATE AS week_start,
        nullif(
            lower(regexp_replace(status_resolucao, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')),
            ''
        ) AS status,
        count(*) AS n_files,
        count(DISTINCT {_typed_json_value("envelope", "$.custom_id", "VARCHAR")}) AS n_tickets
    FROM ({_TICKETS}) WHERE parsed GROUP BY 1, 2
)
"""

DAILY_TOKENS = f"""
SELECT
    day,
    model,
    count(*) AS n_files,
    sum(prompt)::BIGINT AS prompt_tokens,
    sum(completion)::BIGINT AS completion_tokens,
    sum(if(texto IS NULL, prompt + completion, 0))::BIGINT AS wasted_tokens
FROM (
    SELECT
        day,
        texto,
        {_typed_json_value("envelope", "$.response.body.model", "VARCHAR")} AS model,
        {_token_count("prompt_tokens")} AS prompt,
        {_token_count("completion_tokens")} AS completion
    FROM ({_TICKETS})
)
WHERE model IS NOT NULL GROUP BY day, model
"""
