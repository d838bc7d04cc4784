"""DuckDB reference SQL for exact search. Scores every pair, so only suitable for small tables."""

from acervo.queries.snapshots_sql import is_valid_vector

TICKET_SCORES = f"""
WITH asking AS MATERIALIZED (FROM search_questions WHERE {is_valid_vector("ticket_vec")}),
points AS MATERIALIZED (FROM ticket_snapshots WHERE {is_valid_vector("embeddings")})
SELECT
    question_id, snapshot_ts, source_file, custom_id, texto,
    round(list_cosine_similarity(ticket_vec::DOUBLE[], embeddings::DOUBLE[]), 6) AS score
FROM asking, points
"""

TOP_POINTS = f"""
SELECT
    question_id,
    row_number() OVER (PARTITION BY question_id ORDER BY score DESC, snapshot_ts, source_file)::INT
        AS rank,
    snapshot_ts, source_file, score, texto AS content
FROM ({TICKET_SCORES}) QUALIFY rank <= 5
"""

TOP_TICKETS = f"""
SELECT
    question_id,
    row_number() OVER (PARTITION BY question_id ORDER BY score DESC, custom_id)::INT AS rank,
    custom_id, snapshot_ts, source_file, score
FROM (
    FROM ({TICKET_SCORES}) WHERE custom_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY question_id, custom_id ORDER BY score DESC, snapshot_ts DESC, source_file DESC
    ) = 1
)
QUALIFY rank <= 5
"""

CLOSE_MATCHES = f"""
SELECT
    question_id,
    count(*) FILTER (score >= 0.75) AS n_points,
    count(DISTINCT custom_id) FILTER (score >= 0.75) AS n_tickets,
    max(score) AS best_score,
    n_points > 0 AS covered
FROM search_questions LEFT JOIN ({TICKET_SCORES}) USING (question_id)
GROUP BY question_id
"""
