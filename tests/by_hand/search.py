"""Brute-force reference implementations of the search queries."""

import math

from tests.by_hand import documents, tickets
from tests.by_hand.basics import (
    QUERY_INSTRUCTION,
    is_valid_nonzero_vector,
    hashed,
    cosine_similarity_matrix,
    l2_normalize,
    words,
)


def score_tickets(data, rows=None) -> dict:
    """Map each question ID to `(score, row)` pairs for valid nonzero embeddings, in input order."""
    rows = [
        row
        for row in rows or tickets.get_sorted_snapshot_rows(data)
        if is_valid_nonzero_vector(row.embeddings)
    ]
    questions = [
        question
        for question in data.search_questions
        if is_valid_nonzero_vector(question.ticket_vec)
    ]
    scores = cosine_similarity_matrix(
        [q.ticket_vec for q in questions], [row.embeddings for row in rows]
    )
    results = {
        q.question_id: list(zip(query_scores.tolist(), rows))
        for q, query_scores in zip(questions, scores)
    }
    return {question.question_id: [] for question in data.search_questions} | results


def score_documents(data) -> dict:
    rows = list(filter(documents.stored_vector, data.warehouse_rows))
    questions = [
        question
        for question in data.search_questions
        if is_valid_nonzero_vector(question.doc_vec, 768)
    ]
    scores = cosine_similarity_matrix(
        [q.doc_vec for q in questions], list(map(documents.stored_vector, rows))
    )
    return {
        question.question_id: [
            (score, row)
            for score, row in zip(query_scores.tolist(), rows)
            if question.wanted_label in (None, row.classification)
        ]
        for question, query_scores in zip(questions, scores)
    }


def best(scored, key, k) -> list:
    """Return `(rank, score, row)` for the top `k` keys, using each key's best row (last on ties)."""
    by_key = {
        key(row): (score, row)
        for score, row in sorted(scored, key=lambda pair: pair[0])
    }
    top_keys = sorted(by_key, key=lambda row_key: (-by_key[row_key][0], row_key))[:k]
    return [(rank, *by_key[row_key]) for rank, row_key in enumerate(top_keys, 1)]


def get_top_k_tickets(scored, k):
    scored_with_id = [
        (score, row) for score, row in scored if row.custom_id is not None
    ]
    return best(scored_with_id, lambda row: row.custom_id, k)


def expected_top_points(data):
    for question_id, scored in score_tickets(data).items():
        for rank, score, row in best(
            scored, lambda row: (row.snapshot_ts, row.source_file), 5
        ):
            yield question_id, rank, row.snapshot_ts, row.source_file, score, row.texto


def expected_top_tickets(data):
    for question_id, scored in score_tickets(data).items():
        for rank, score, row in get_top_k_tickets(scored, 5):
            yield question_id, rank, row.custom_id, row.snapshot_ts, row.source_file, score


def expected_top_current_tickets(data):
    for question_id, scored in score_tickets(
        data, tickets.get_current_tickets(data).values()
    ).items():
        for rank, score, row in get_top_k_tickets(scored, 3):
            yield question_id, rank, row.custom_id, score, row.texto


def expected_top_documents(data):
    for question_id, scored in score_documents(data).items():
        for rank, score, row in best(scored, lambda row: row.blob_path, 5):
            yield question_id, rank, row.blob_path, score


def expected_relevance_metrics(data):
    def compute_dcg(grades):
        return sum(grade / math.log2(rank + 1) for rank, grade in enumerate(grades, 1))

    judgments = sorted(data.relevance_grades, key=lambda judgment: judgment.grade_id)
    judgments = [
        judgment
        for judgment in judgments
        if judgment.item is not None and judgment.grade in (0, 1, 2)
    ]
    for side, hits in {
        "ticket": expected_top_tickets(data),
        "article": expected_top_documents(data),
    }.items():
        hits = list(hits)
        for question_id in (row.question_id for row in data.search_questions):
            question_judgments = [
                j for j in judgments if (j.question_id, j.side) == (question_id, side)
            ]
            grade_by_item = {
                judgment.item: judgment.grade for judgment in question_judgments
            }
            hit_grades = [
                grade_by_item.get(hit[2]) for hit in hits if hit[0] == question_id
            ]
            relevant_ranks = [rank for rank, grade in enumerate(hit_grades, 1) if grade]
            ideal_dcg = compute_dcg(sorted(grade_by_item.values(), reverse=True)[:5])
            counts = (
                sum(map(bool, grade_by_item.values())),
                len(hit_grades),
                len(relevant_ranks),
                hit_grades.count(None),
            )
            if ideal_dcg:
                ndcg = compute_dcg([grade or 0 for grade in hit_grades]) / ideal_dcg
                yield question_id, side, *counts, 1 / min(
                    relevant_ranks, default=math.inf
                ), ndcg
            else:
                yield question_id, side, *counts, None, None


def expected_top_passages(data):
    files = tickets.get_files_with_passage(data)
    questions = [
        question for question in data.search_questions if words(question.question or "")
    ]
    query_vectors = [
        hashed(QUERY_INSTRUCTION + question.question, 1024) for question in questions
    ]
    for question, query_scores in zip(
        questions,
        cosine_similarity_matrix(query_vectors, [hashed(f.texto, 1024) for f in files]),
    ):
        for rank, score, file in best(
            zip(query_scores.tolist(), files), lambda file: file.source_file, 5
        ):
            yield question.question_id, rank, file.source_file, score


def contexts(data):
    def get_top_texts(scored, column, k):
        scored_texts = [
            (score, getattr(row, column))
            for score, row in scored
            if getattr(row, column)
        ]
        return [text for *_, text in best(scored_texts, str, k)]

    scored_articles = score_documents(data)
    for question_id, scored in score_tickets(data).items():
        passages = get_top_texts(scored, "texto", 3)
        previews = get_top_texts(
            scored_articles.get(question_id, []), "text_preview", 2
        )
        yield question_id, len(passages), len(previews), "\n\n".join(
            passages + previews
        )


def expected_question_coverage(data):
    for question_id, scored in score_tickets(data).items():
        matched_ids = [row.custom_id for score, row in scored if score >= 0.75]
        max_score = max((score for score, _ in scored), default=None)
        yield question_id, len(matched_ids), len(
            set(matched_ids) - {None}
        ), max_score, bool(matched_ids)


def expected_diversified_results(data):
    def compute_mmr_score(score, row, selected):
        max_similarity = max(
            (
                l2_normalize(row.embeddings) @ l2_normalize(vector)
                for vector in selected
            ),
            default=0,
        )
        return round(score - max_similarity, 6)

    for question_id, scored in score_tickets(data).items():
        candidates, selected = [
            (score, row) for _, score, row in get_top_k_tickets(scored, 20)
        ], []
        while candidates and len(selected) < 5:
            candidates.sort(
                key=lambda pair: (
                    -compute_mmr_score(*pair, selected),
                    pair[1].custom_id,
                )
            )
            score, row = candidates.pop(0)
            selected.append(row.embeddings)
            yield question_id, len(selected), row.custom_id, score
