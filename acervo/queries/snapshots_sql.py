"""DuckDB SQL equivalents of the snapshot queries."""


def is_valid_vector(vector: str, dimension: int = 64) -> str:
    """Build a SQL predicate checking that a vector has `dimension` finite values, not all zero."""
    finite_count, nonzero_count = (
        f"len([x FOR x IN {vector} IF {predicate}])"
        for predicate in ("isfinite(x)", "x != 0")
    )
    return f"len({vector}) = {dimension} AND {finite_count} = {dimension} AND {nonzero_count} > 0"


PASSAGE_LENGTHS = """
SELECT
    snapshot_ts,
    count(texto) AS n_texts,
    count(*) - n_texts AS n_missing,
    round_even(avg(length(texto)), 0)::BIGINT AS avg_chars
FROM ticket_snapshots GROUP BY snapshot_ts
"""

PREVIEWS = """
SELECT
    snapshot_ts,
    row_number() OVER (PARTITION BY snapshot_ts ORDER BY source_file)::INT AS rank,
    source_file,
    left(texto, 100) || '...' AS preview
FROM ticket_snapshots WHERE texto IS NOT NULL QUALIFY rank <= 3
"""

VECTOR_SHAPES = """
SELECT
    snapshot_ts,
    count(*) AS n_rows,
    count(embeddings) AS n_vectors,
    min(len(embeddings))::INT AS min_dim,
    max(len(embeddings))::INT AS max_dim,
    count(*) FILTER (len([x FOR x IN embeddings IF isfinite(x)]) < len(embeddings)) AS n_damaged,
    count(*) FILTER (len([x FOR x IN embeddings IF x = 0]) = nullif(len(embeddings), 0)) AS n_zero
FROM ticket_snapshots GROUP BY snapshot_ts
"""

DRIFT = f"""
WITH usable AS (
    SELECT snapshot_ts, embeddings::DOUBLE[] AS v
    FROM ticket_snapshots WHERE {is_valid_vector("embeddings")}
),
coordinates AS (
    SELECT snapshot_ts, unnest(range(64)) AS axis, unnest(v) / sqrt(list_dot_product(v, v)) AS x
    FROM usable
),
centres AS (
    SELECT snapshot_ts, count(*) AS n_vectors, avg(x) AS mean,
        avg(x) - lag(avg(x)) OVER (PARTITION BY axis ORDER BY snapshot_ts) AS step
    FROM coordinates GROUP BY snapshot_ts, axis
)
SELECT
    snapshot_ts,
    n_vectors,
    round(sqrt(sum(mean * mean)), 6) AS concentration,
    round(sqrt(sum(step * step)), 6) AS shift
FROM centres GROUP BY snapshot_ts, n_vectors
"""

SNAPSHOT_DIFF = """
WITH steps AS (
    SELECT snapshot_ts AS later_ts, lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS previous_ts
    FROM (SELECT DISTINCT snapshot_ts FROM ticket_snapshots) QUALIFY previous_ts IS NOT NULL
),
earlier AS (FROM steps JOIN ticket_snapshots ON snapshot_ts = previous_ts),
later AS (FROM steps JOIN ticket_snapshots ON snapshot_ts = later_ts)
SELECT
    later_ts AS snapshot_ts,
    source_file,
    previous_ts,
    CASE
        WHEN earlier.snapshot_ts IS NULL THEN 'added'
        WHEN later.snapshot_ts IS NULL THEN 'removed'
        WHEN earlier.texto IS DISTINCT FROM later.texto THEN 'rewritten'
        WHEN earlier.embeddings IS DISTINCT FROM later.embeddings THEN 'reembedded'
    END AS change
FROM earlier FULL JOIN later USING (later_ts, previous_ts, source_file)
WHERE change IS NOT NULL
"""

ALL_ROWS = """
SELECT snapshot_ts, source_file, custom_id, channel, texto, len(embeddings)::INT AS dim
FROM ticket_snapshots
"""

LATEST_VERSIONS = """
SELECT
    snapshot_ts, source_file, custom_id, texto,
    len(embeddings)::INT AS dim,
    min(snapshot_ts) OVER ticket AS first_snapshot_ts,
    count(*) OVER ticket AS n_rows,
    count(DISTINCT source_file) OVER ticket AS n_files
FROM ticket_snapshots
WINDOW ticket AS (PARTITION BY custom_id, if(custom_id IS NULL, source_file, NULL))
QUALIFY row_number() OVER (ticket ORDER BY snapshot_ts DESC, source_file DESC) = 1
"""

SIZES_AFTER_PRUNING = """
SELECT snapshot_ts, count(*) AS n_before, count(*) FILTER (age <= 3 OR is_latest) AS n_after
FROM (
    SELECT
        snapshot_ts,
        dense_rank() OVER (ORDER BY snapshot_ts DESC) AS age,
        snapshot_ts = max(snapshot_ts) OVER (PARTITION BY source_file) AS is_latest
    FROM ticket_snapshots
)
GROUP BY snapshot_ts
"""
