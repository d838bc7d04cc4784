"""DuckDB SQL for the final output of the fetch monitoring and question search streams."""

from acervo.queries.crawl_sql import HOST
from acervo.queries.search_sql import TICKET_SCORES
from acervo.queries.snapshots_sql import LATEST_VERSIONS

HOURLY_RESPONSES = f"""
SELECT
    to_timestamp(floor(epoch_us(replied_at) / 3600e6) * 3600) AS window_start,
    {HOST} AS host,
    count(*) AS n_replies,
    count(*) FILTER (status = 200) AS n_ok,
    count(*) FILTER (status = 429) AS n_throttled,
    count(*) FILTER (status IS NULL) AS n_unreachable
FROM (SELECT DISTINCT url, attempt, replied_at, status FROM fetch_replies)
GROUP BY 1, 2
"""

TOP_CURRENT_TICKETS = f"""
SELECT
    question_id,
    row_number() OVER (PARTITION BY question_id ORDER BY score DESC, custom_id)::INT AS rank,
    custom_id, score, texto AS content
FROM ({TICKET_SCORES}) SEMI JOIN ({LATEST_VERSIONS}) USING (snapshot_ts, source_file, custom_id)
QUALIFY rank <= 3
"""
