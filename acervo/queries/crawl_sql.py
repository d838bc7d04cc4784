"""DuckDB reference SQL for the crawl queries that need no HTML parsing."""

HOST = "CASE WHEN contains(url, '://') THEN lower(regexp_extract(url, '://([^/?#:]*)', 1)) END"

LAYER_KEYS = r"""
SELECT DISTINCT
    url,
    regexp_replace(url, '[^\pL\pN_-]', '', 'g') AS slug,
    'bronze/' || slug || '/' || slug || '.html' AS bronze_path,
    'silver/' || slug || '.txt' AS silver_path
FROM fetch_replies
"""

DOWNLOADS = """
WITH tries AS (
    SELECT url, min(attempt) FILTER (status = 200 AND attempt BETWEEN 1 AND 5) AS success
    FROM fetch_replies GROUP BY url
)
SELECT DISTINCT
    t.url,
    success IS NOT NULL AS fetched,
    coalesce(success, 5) AS attempts,
    r.status,
    CASE WHEN success IS NOT NULL THEN coalesce(r.body, '') END AS html
FROM tries t LEFT JOIN fetch_replies r ON r.url = t.url AND r.attempt = coalesce(success, 5)
"""

HEALTH_BY_HOST = f"""
SELECT
    {HOST} AS host,
    count(*) AS n_urls,
    count(*) FILTER (fetched) AS n_fetched,
    count(*) FILTER (fetched AND attempts = 1) AS n_first_try,
    sum(attempts)::BIGINT AS n_requests,
    n_fetched / n_urls AS success_rate
FROM ({DOWNLOADS}) GROUP BY 1
"""

EXTRACTION_BACKLOG = """
SELECT * FROM (
    SELECT
        'silver/' || left(split_part(b.blob_path, '/', -1), -5) || '.txt' AS blob_path,
        b.blob_path AS source_path,
        updated_at AS source_updated_at
    FROM bronze_blobs b WHERE b.blob_path ILIKE '%.html'
) ANTI JOIN silver_blobs USING (blob_path)
QUALIFY row_number() OVER (PARTITION BY blob_path ORDER BY source_path) = 1
"""
