"""Schemas for the input tables and the tables maintained by the jobs."""

DOCUMENT_DIM = 768
TICKET_DIM = 64

INDEX_PAGES = (
    "index_id bigint, url string, fetched_at timestamp, status int, html string"
)
FETCH_REPLIES = "url string, attempt int, replied_at timestamp, status int, body string"
BRONZE_BLOBS = (
    "blob_path string, updated_at timestamp, content_type string, html string"
)
SILVER_BLOBS = (
    "blob_path string, updated_at timestamp, content_type string, content binary"
)
CONTROL_LEDGER = "file_name string, classification string, processed_at timestamp"
WAREHOUSE_ROWS = (
    "file_name string, blob_path string, classification string, embedding_json string, "
    "text_preview string"
)
MODEL_REPLIES = (
    "call_id bigint, blob_path string, endpoint string, replied_at timestamp, status int, "
    "body string"
)
TICKET_FILES = "source_file string, modified_at timestamp, raw_json string"
TICKET_SNAPSHOTS = (
    "snapshot_ts bigint, source_file string, custom_id string, channel string, texto string, "
    "embeddings array<float>"
)
POINT_UPSERTS = (
    "upsert_id bigint, batch_no int, sent_at timestamp, point_id bigint, vector array<float>, "
    "payload string"
)
EMBED_REQUESTS = "request_id bigint, received_at timestamp, body string"
SEARCH_QUESTIONS = (
    "question_id bigint, asked_at timestamp, question string, wanted_label string, "
    "ticket_vec array<float>, doc_vec array<float>"
)
RELEVANCE_GRADES = "grade_id bigint, question_id bigint, side string, item string, grade int, graded_at timestamp"
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

INPUT_TABLES = {
    "index_pages": INDEX_PAGES,
    "fetch_replies": FETCH_REPLIES,
    "portal_replies": FETCH_REPLIES,
    "bronze_blobs": BRONZE_BLOBS,
    "silver_blobs": SILVER_BLOBS,
    "control_ledger": CONTROL_LEDGER,
    "warehouse_rows": WAREHOUSE_ROWS,
    "model_replies": MODEL_REPLIES,
    "ticket_files": TICKET_FILES,
    "ticket_snapshots": TICKET_SNAPSHOTS,
    "point_upserts": POINT_UPSERTS,
    "embed_requests": EMBED_REQUESTS,
    "search_questions": SEARCH_QUESTIONS,
    "relevance_grades": RELEVANCE_GRADES,
    "documents": DOCUMENTS,
}

# The layers add lineage columns, which are null for objects written externally.
BRONZE_LAYER = f"{BRONZE_BLOBS}, url string"
SILVER_LAYER = f"{SILVER_BLOBS}, source_path string, source_updated_at timestamp"
FAILED_DOWNLOADS = "blob_path string, url string, attempts int, status int, error string, failed_at timestamp"
