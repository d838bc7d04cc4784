"""DuckDB reference SQL for the document, model response, ledger and warehouse queries."""

_TEXTS = """
SELECT
    blob_path,
    split_part(blob_path, '/', -1) AS file_name,
    coalesce(octet_length(content), 0) AS n_bytes,
    coalesce(try(decode(content)), '') AS text
FROM silver_blobs WHERE blob_path ILIKE '%.txt'
"""

_CALLS = """
SELECT DISTINCT
    call_id, blob_path, endpoint, replied_at,
    coalesce(status >= 400, true) AS is_error,
    CASE WHEN status < 400 THEN try_cast(body AS JSON) END AS reply,
    json_extract(reply, '$.candidates[0].content.parts[0].text') AS part,
    CASE WHEN json_type(part) = 'VARCHAR' THEN part ->> '$' END AS answer,
    NOT coalesce(regexp_matches(lower(answer), 'legisla|sistema'), false) AS defaulted,
    NOT coalesce(regexp_full_match(reply ->> '$.embedding.values', '\\[[-+.,0-9eE]+]'), false)
        AS no_vector
FROM model_replies WHERE endpoint IN ('embed', 'classify')
"""

PENDING_DOCUMENTS = f"""
SELECT blob_path, file_name, n_bytes FROM ({_TEXTS}) ANTI JOIN control_ledger USING (file_name)
"""

FILE_MANIFEST = (
    f"SELECT * EXCLUDE (text) FROM ({_TEXTS}) WHERE blob_path LIKE 'silver%'"
)

WHOLE_TEXTS = (
    f"SELECT * EXCLUDE (n_bytes) FROM ({_TEXTS}) WHERE blob_path LIKE 'silver%'"
)

LEDGER_ENTRIES = "SELECT file_name, classification, processed_at FROM control_ledger"

LATEST_LEDGER_ENTRIES = """
SELECT file_name, classification, processed_at, count(*) OVER (PARTITION BY file_name) AS n_lines
FROM control_ledger WHERE file_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY file_name ORDER BY processed_at DESC NULLS LAST, classification NULLS LAST
) = 1
"""

RECONCILIATION = """
SELECT
    file_name,
    count(*) FILTER (blob_path IS NULL) AS n_ledger,
    count(blob_path) AS n_warehouse,
    count(DISTINCT blob_path) AS n_paths,
    CASE
        WHEN n_warehouse = 0 THEN 'not_loaded'
        WHEN n_ledger = 0 THEN 'not_ledgered'
        WHEN count(DISTINCT classification) > 1 THEN 'label_conflict'
        WHEN n_ledger > n_paths OR n_warehouse > n_paths THEN 'repeated'
        ELSE 'ok'
    END AS verdict
FROM (FROM control_ledger UNION ALL BY NAME FROM warehouse_rows)
WHERE file_name IS NOT NULL GROUP BY file_name
"""

ROWS_AFTER_ONE_RUN = f"""
WITH pending AS ({PENDING_DOCUMENTS}),
loads AS (
    SELECT file_name, blob_path, count(*) AS n_warehouse
    FROM (FROM warehouse_rows UNION ALL BY NAME FROM pending) GROUP BY ALL
),
lines AS (
    SELECT file_name, count(*) AS n
    FROM (FROM control_ledger UNION ALL BY NAME FROM pending) GROUP BY ALL
)
SELECT loads.*, coalesce(n, 0) AS n_ledger FROM loads LEFT JOIN lines USING (file_name)
"""

LABEL_RESPONSES = f"""
SELECT
    blob_path,
    answer,
    CASE WHEN lower(answer) LIKE '%legisla%' THEN 'legislacao' ELSE 'sistema' END AS classification,
    defaulted
FROM ({_CALLS}) WHERE endpoint = 'classify'
QUALIFY row_number() OVER (PARTITION BY blob_path ORDER BY call_id DESC) = 1
"""

DOCUMENT_LABELS = rf"""
SELECT
    blob_path,
    coalesce(CASE WHEN asked THEN r.classification END, 'sistema') AS classification,
    asked AND coalesce(defaulted, true) AS label_failed
FROM (SELECT blob_path, regexp_matches(text, '[^\pZ\t-\r\x85]') AS asked FROM ({_TEXTS}))
LEFT JOIN ({LABEL_RESPONSES}) r USING (blob_path)
"""

FAILURE_RATES = f"""
SELECT
    make_timestamp(epoch_us(replied_at))::DATE AS day,
    endpoint,
    count(*) AS n_calls,
    count(*) FILTER (is_error) AS n_errors,
    count(*) FILTER (NOT is_error AND if(endpoint = 'embed', no_vector, defaulted)) AS n_unusable,
    (n_errors + n_unusable) / n_calls AS fallback_rate
FROM ({_CALLS}) GROUP BY 1, 2
"""
