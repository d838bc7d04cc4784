"""Vector search queries over tickets and articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.backends.encoders import HashingEncoder
from acervo.operators.enrich import readable_documents
from acervo.operators.snapshots import ROW_ORDER, current_ticket_vectors
from acervo.queries.workspace import Workspace
from acervo.schemas import TICKET_DIM
from acervo.search import retrieval
from acervo.search.evaluation import evaluate_graded
from acervo.search.index import VectorIndex
from acervo.search.ranking import Ranking

TEXT_ENCODER = HashingEncoder(1024)


def cosine_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the exact top `k` snapshot rows per question by cosine similarity."""
    ws = Workspace(spark, data_dir)
    hits = retrieval.search_tickets(
        ws["search_questions"],
        ws["ticket_snapshots"],
        Ranking(k, ROW_ORDER),
        keep=["texto"],
    )
    return hits.select(
        "question_id", "rank", *ROW_ORDER, "score", F.col("texto").alias("content")
    )


def search_distinct_tickets(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Run an exact search with each question's results deduplicated by ticket."""
    ws = Workspace(spark, data_dir)
    hits = retrieval.search_distinct_tickets(
        ws["search_questions"], ws["ticket_snapshots"], k
    )
    return hits.select("question_id", "rank", "custom_id", *ROW_ORDER, "score")


def search_documents_by_label(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top `k` warehouse articles per question, filtered by the requested label."""
    ws = Workspace(spark, data_dir)
    hits = retrieval.search_documents(ws["search_questions"], ws["warehouse_rows"], k)
    return hits.select("question_id", "rank", "blob_path", "score")


def evaluate_graded_retrieval(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Evaluate ticket and article search per question against the agents' relevance grades."""
    ws = Workspace(spark, data_dir)
    ticket_hits = search_distinct_tickets(spark, data_dir, k)
    article_hits = search_documents_by_label(spark, data_dir, k)
    results = {
        "ticket": ticket_hits.selectExpr("question_id", "rank", "custom_id AS item"),
        "article": article_hits.selectExpr("question_id", "rank", "blob_path AS item"),
    }
    return evaluate_graded(ws["search_questions"], results, ws["relevance_grades"], k)


def search_tickets_by_text(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Encode the current passages and questions, and return the top `k` passages per question."""
    ws = Workspace(spark, data_dir)
    hits = retrieval.search_by_text(
        ws["search_questions"], ws.passages(), TEXT_ENCODER, k
    )
    return hits.select("question_id", "rank", "source_file", "score")


def build_answer_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each question's RAG context from the retrieved passages and previews."""
    ws = Workspace(spark, data_dir)
    return retrieval.build_answer_context(
        ws["search_questions"], ws["ticket_snapshots"], ws["warehouse_rows"]
    )


def question_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count close matches per question to identify questions that no ticket covers."""
    ws = Workspace(spark, data_dir)
    return retrieval.question_coverage(ws["search_questions"], ws["ticket_snapshots"])


def diversified_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five tickets per question, balancing relevance and diversity."""
    ws = Workspace(spark, data_dir)
    return retrieval.diversified_search(ws["search_questions"], ws["ticket_snapshots"])


def approximate_ticket_search(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Build, save and query an approximate nearest neighbour index of the snapshot rows."""
    ws = Workspace(spark, data_dir)
    points = retrieval.ticket_points(ws["ticket_snapshots"], *ROW_ORDER)
    VectorIndex.build(points, TICKET_DIM).save(ws.location("index"))
    index = VectorIndex.load(spark, ws.location("index"))
    hits = index.search(
        retrieval.ticket_queries(ws["search_questions"]), Ranking(k, ROW_ORDER)
    )
    return hits.select(
        F.col("query_id").alias("question_id"), "rank", *ROW_ORDER, "score"
    )


def similar_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's five nearest neighbours, to show how similar cases were resolved."""
    snapshots = Workspace(spark, data_dir)["ticket_snapshots"]
    return retrieval.similar_tickets(current_ticket_vectors(snapshots))


def suggest_articles_for_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the help article nearest to each ticket's question, using one encoder for both."""
    ws = Workspace(spark, data_dir)
    articles = readable_documents(ws["silver_blobs"])
    return retrieval.suggest_articles(ws.passages(), articles, TEXT_ENCODER)


def estimate_retrieval_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hit rate at 1, 5 and 10 for retrieving a ticket's passage from its own question."""
    return retrieval.estimate_hit_rate(
        Workspace(spark, data_dir).passages(), TEXT_ENCODER
    )
