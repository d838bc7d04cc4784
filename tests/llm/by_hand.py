"""Naive reference implementations of the operators in plain Python."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import combinations
from pathlib import Path

import numpy as np
import sentencepiece
import tokenizers

ENTITY_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


@cache
def _load_reference_tokenizer(file: str):
    path = str(Path(os.environ["TOKENIZER_DIR"], file))
    if file.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def encode_token_ids(text: str | None, file: str) -> list[int]:
    return _load_reference_tokenizer(file)(text or "")


def pieces(documents: list[tuple], capacity: int) -> list[tuple]:
    """Chunk each document's tokens and return `(doc_id, piece, start, length, ids_crc32)` rows."""
    rows = []
    for doc_id, text in documents:
        token_ids = np.array([*encode_token_ids(text, "word_bpe_49k.json"), 1], "<u4")
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            rows.append(
                (doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )
    return rows


def count_best_fit_decreasing_bins(lengths: list[int], capacity: int) -> int:
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (free for free in free_capacities if free >= length), default=None
        )
        if best_fit is not None:
            free_capacities.remove(best_fit)
        free_capacities.append((best_fit or capacity) - length)
    return len(free_capacities)


def _is_valid_entity(entity_type: str, value: str) -> bool:
    digits = [int(char) for char in value if char in "0123456789"]
    if entity_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if entity_type == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return entity_type == "email" or 8 <= len(digits) <= 15


def find_entity_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (entity_type, *match.span())
        for entity_type, pattern in ENTITY_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid_entity(entity_type, match[0])
    ]


def summarize_entities(text: str | None) -> tuple:
    """Return the entity count for each type, followed by the SHA-256 digest of the spans."""
    spans = find_entity_spans(text)
    counts = Counter(entity_type for entity_type, _, _ in spans)
    serialized = ",".join(
        f"{entity_type}:{start}:{end}" for entity_type, start, end in spans
    )
    return (
        *(counts[entity_type] for entity_type in ENTITY_PATTERNS),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def find_disclosing_terms(
    corpus: list[str | None], threshold: float
) -> dict[str | None, list[tuple]]:
    """Map each text to `(start, end, replacement)` for terms that disclose one of its entities."""
    word_pattern = re.compile(r"[^\W_]+")
    n_docs = len(corpus)
    doc_freq = Counter()
    texts_by_entity = {}
    term_spans = {}

    def get_forms(terms: list[str]) -> set[str]:
        return {form for term in terms for form in (term, f"{term[:3]}*")}

    for text in corpus:
        masked, spans = text or "", find_entity_spans(text)
        doc_freq.update(get_forms(word_pattern.findall(masked.lower())))
        for entity in {text[start:end] for _, start, end in spans}:
            texts_by_entity.setdefault(entity, []).append(text)
        for _, start, end in spans:
            masked = masked[:start] + " " * (end - start) + masked[end:]
        term_spans[text] = {
            match.span(): match[0].lower() for match in word_pattern.finditer(masked)
        }

    def discloses_entity(form: str, entity_texts: list[str]) -> bool:
        cooccurrences = [
            text
            for text in entity_texts
            if form in get_forms(list(term_spans[text].values()))
        ]
        log_precision = math.log(
            len(cooccurrences) / max(doc_freq[form], len(cooccurrences))
        )
        information_content = math.log(n_docs / len(entity_texts))
        surprisal = len(set(cooccurrences)) * (
            math.log(n_docs / len(set(entity_texts))) + log_precision
        )
        meets_pmi_threshold = (
            information_content + log_precision >= threshold * information_content > 0
        )
        return meets_pmi_threshold and surprisal >= math.log(n_docs)

    def is_risky(form: str, text: str | None) -> bool:
        return any(
            discloses_entity(form, entity_texts)
            for entity_texts in texts_by_entity.values()
            if text in entity_texts
        )

    def get_replacement(term: str, text: str) -> str:
        return (
            "[TERM]"
            if len(term) <= 3 or is_risky(f"{term[:3]}*", text)
            else f"{term[:3]}*"
        )

    return {
        text: [
            (*span, get_replacement(term, text))
            for span, term in term_by_span.items()
            if is_risky(term, text)
        ]
        for text, term_by_span in term_spans.items()
    }


def compute_unigram_scores(
    training_texts: list[str | None], documents: list[tuple]
) -> list[tuple]:
    """Return `(doc_id, n_tokens, n_known, base_score)` for each document.

    The end-of-document token is a space, which cannot collide with any word.
    """
    counts = Counter(token for text in training_texts for token in [*words(text), b" "])
    total = counts.total() + len(counts) + 1
    scores = []
    for doc_id, text in documents:
        frequencies = [counts[token] for token in [*words(text), b" "]]
        score = sum(math.log10((n + 1) / total) for n in frequencies)
        scores.append(
            (doc_id, len(frequencies), sum(n > 0 for n in frequencies), score)
        )
    return scores


def shingles(tokens: list, shingle_size: int) -> frozenset:
    starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
    return frozenset(tuple(tokens[start : start + shingle_size]) for start in starts)


def compute_jaccard_components(
    documents: list[tuple], shingle_size: int, threshold: str
) -> list[tuple]:
    """Return `(doc_id, n_shingles, component_id, n_links)` using all-pairs Jaccard similarity."""
    shingle_sets = [
        frozenset(map(hash, shingles(words(text), shingle_size)))
        for _, text in documents
    ]
    eligible_rows = [
        row
        for row, (doc_id, _) in enumerate(documents)
        if shingle_sets[row] and doc_id is not None
    ]
    components = [{row} for row in range(len(documents))]
    degrees = Counter()
    num, den = Fraction(threshold).as_integer_ratio()
    for a, b in combinations(eligible_rows, 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if den * min_size < num * max_size:
            continue
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        if den * intersection_size >= num * (min_size + max_size - intersection_size):
            degrees.update((a, b))
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                for row in merged:
                    components[row] = merged
    return [
        (
            doc_id,
            len(shingle_sets[row]),
            min(documents[member][0] for member in components[row]),
            degrees[row],
        )
        for row, (doc_id, _) in enumerate(documents)
    ]


def leaks(
    documents: list[tuple], items: list[tuple], shingle_size: int = 5
) -> dict[tuple, float]:
    """Return the maximum window similarity for each document-item pair that shares a shingle."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\W_]+", (text or "").lower())

    items = [
        (item_id, tokenize(text))
        for item_id, text in set(items)
        if len(tokenize(text)) >= shingle_size
    ]
    items = [
        (item_id, len(tokens), shingles(tokens, shingle_size))
        for item_id, tokens in items
    ]
    item_freq = Counter(
        shingle for _, _, item_shingles in items for shingle in item_shingles
    )
    idf_weights = {
        shingle: math.ceil(1000 * math.log1p(len(items) / n))
        for shingle, n in item_freq.items()
    }
    similarities = {}
    for doc_id, text in documents:
        tokens = tokenize(text)
        doc_shingles = shingles(tokens, shingle_size)
        for item_id, length, item_shingles in items:
            if item_shingles & doc_shingles:
                windows = (
                    tokens[n : n + length]
                    for n in range(max(len(tokens) - length + 1, 1))
                )
                max_overlap = max(
                    sum(map(idf_weights.get, item_shingles & shingles(w, shingle_size)))
                    for w in windows
                )
                similarities[doc_id, item_id] = max_overlap / sum(
                    map(idf_weights.get, item_shingles)
                )
    return similarities
