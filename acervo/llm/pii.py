"""Detects PII and the terms that could reveal it (Sánchez and Batet, JASIST 2016).

Regexes detect the protected entities: e-mail addresses, IP addresses, card and phone numbers.
Masking an entity is not enough if the surrounding words occur almost exclusively with it. A term t
discloses the fraction PMI(e; t) / IC(e) of the information in entity e, both estimated from
corpus-wide document frequencies. In documents that contain e, a term above the threshold is
generalised to its prefix, or redacted if the prefix also discloses too much.

Implemented entirely with built-in Spark expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.functions.columns import let
from acervo.llm.corpus import stage_with_shuffle_cleanup, to_valid_utf8
from acervo.llm.expressions import matches, prefix_scan
from acervo.operators.relational import (
    skew_safe_join,
    repartition_small_input,
    with_pushdown_barrier,
)

TERM = "term"
TERM_PLACEHOLDER = "[TERM]"
_CUT = "*"
_MAX_COMMON_FORMS = 1 << 19
_MAX_COMMON_BYTES = 32
_SALT_BUCKETS = 256
_WORD = r"[\p{L}\p{M}\p{N}]++"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    return F.forall(F.split(address, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _passes_luhn(number: Column) -> Column:
    digits = F.split(F.reverse(_extract_digits(number)), "")
    doubled = F.transform(
        digits, lambda digit, index: digit.cast("int") * (1 + index % 2)
    )
    checksum = F.aggregate(
        doubled, F.lit(0), lambda acc, n: acc + n - 9 * (n > 9).cast("int")
    )
    return checksum % 10 == 0


# Maps each entity kind to its regex and a validator for the matches. The patterns are written to
# run in linear time and without stack growth, even on very long runs of matching characters.
ENTITY_KINDS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets),
    "card": (
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
        _passes_luhn,
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda number: F.length(_extract_digits(number)).between(8, 15),
    ),
}
_ENTITY_PREFILTER_PATTERN = "[0-9@]"


@dataclass(frozen=True)
class DisclosureRule:
    """Criteria for when a term discloses an entity, and the prefix length used to generalise it.

    Besides disclosing at least `threshold`, the term must co-occur with the entity in `min_texts`
    distinct texts, and that must be expected by chance at most once in the corpus. A word that
    occurs only once thus discloses a private address next to it, but not one in thousands of texts.
    """

    threshold: float = 0.95
    min_texts: int = 1
    kept_letters: int = 3

    def is_broken(
        self, joint_docs: Column, joint_texts: Column, n_documents: int
    ) -> Column:
        """Check if a form discloses an entity, given how many documents and texts contain both."""
        log_precision = F.log(joint_docs / F.greatest("form_documents", joint_docs))
        information = F.log(n_documents / F.col("entity_documents"))
        surprisal = joint_texts * (
            F.log(n_documents / F.col("entity_texts")) + log_precision
        )
        return (
            (information + log_precision >= self.threshold * information)
            & (information > 0)
            & (joint_texts >= self.min_texts)
            & (surprisal >= F.log(F.lit(n_documents)))
        )

    def max_form_documents(self, n_documents: int) -> Column:
        """Return the highest document frequency that can reach the threshold, allowing for rounding."""
        max_ratio = F.pow(n_documents / F.col("entity_documents"), 1 - self.threshold)
        return F.floor(F.col("entity_documents") * max_ratio * (1 + 1e-9))

    def generalise(self, term: Column) -> Column:
        return F.concat(F.left(term, F.lit(self.kept_letters)), F.lit(_CUT))


def entity_spans(text: Column) -> Column:
    """Return `start, end, kind, value` for each entity in the text, ordered by kind, then start."""

    def find_spans(kind: str) -> Column:
        pattern, is_valid = ENTITY_KINDS[kind]
        valid = F.filter(matches(text, pattern), lambda match: is_valid(match["value"]))
        return F.transform(
            valid, lambda match: _build_span(match, F.lit(kind), value=match["value"])
        )

    spans = F.concat(*map(find_spans, ENTITY_KINDS))
    return F.when(text.rlike(_ENTITY_PREFILTER_PATTERN), spans).otherwise(F.array())


def find_personal_data(
    documents: DataFrame, rule: DisclosureRule = DisclosureRule()
) -> DataFrame:
    """Return `doc_id, spans` for every row, where each span has `start, end, kind, replacement`.

    Offsets are in code points and end-exclusive. Spans are ordered by kind (`ENTITY_KINDS` order,
    then `term`) and by start. Entities of different kinds may overlap. Texts without an entity,
    including null and empty ones, have no spans. Duplicate rows are preserved, and count as
    separate documents but as one distinct text.
    """
    annotated = _with_spans(documents.select("doc_id", "text"), rule)
    return annotated.select("row.doc_id", "spans")


def sanitise(
    documents: DataFrame, rule: DisclosureRule = DisclosureRule()
) -> DataFrame:
    """Replace every detected span in `text`, preserving all rows and columns of `documents`.

    Texts without spans, including nulls, are left unchanged.
    """
    text, spans = F.col("row.text"), F.col("spans")
    redacted = _replace_spans(
        to_valid_utf8(text), spans, lambda span, _: span["replacement"]
    )
    row = F.col("row").withField(
        "text", F.when(F.size(spans) > 0, redacted).otherwise(text)
    )
    return _with_spans(documents, rule).select(F.inline(F.array(row)))


def _with_spans(documents: DataFrame, rule: DisclosureRule) -> DataFrame:
    """Return each `row` with its `spans`. Only rows containing an entity are staged or shuffled."""
    text = to_valid_utf8("row.text")
    df = repartition_small_input(documents).select(F.struct("*").alias("row"))
    df = with_pushdown_barrier(df, entities=let(text, entity_spans))
    join_keys = {
        "text_key": F.xxhash64(text),
        "salt": F.monotonically_increasing_id() % _SALT_BUCKETS,
    }
    pii_docs = stage_with_shuffle_cleanup(
        df.where(F.size("entities") > 0).withColumns(join_keys), "exposed"
    ).rows
    terms = _find_disclosing_terms(pii_docs.withColumn("text", text), documents, rule)
    # Replicate each text's terms across its salts so that duplicate texts don't skew the join.
    salts = pii_docs.select(*join_keys).distinct()
    terms = stage_with_shuffle_cleanup(
        skew_safe_join(salts, terms, "text_key", "inner"), "terms"
    ).rows

    def mask_entity(entity: Column) -> Column:
        mask = F.concat(F.lit("["), F.upper(entity["kind"]), F.lit("]"))
        return _build_span(entity, entity["kind"], replacement=mask)

    spans = F.concat(
        F.transform("entities", mask_entity), F.coalesce("terms", F.array())
    )
    with_pii = pii_docs.join(terms, list(join_keys), "left").select(
        "row", spans.alias("spans")
    )
    without_pii = df.where(F.size("entities") == 0).select(
        "row", F.array().alias("spans")
    )
    return with_pii.unionByName(without_pii)


def _find_disclosing_terms(
    pii_docs: DataFrame, documents: DataFrame, rule: DisclosureRule
) -> DataFrame:
    """Return `text_key, terms`: the spans of words that disclose an entity in the same text."""
    n_documents = documents.count()
    mentions = stage_with_shuffle_cleanup(
        _extract_entity_mentions(pii_docs, rule), "mentions"
    ).rows
    limit = F.max(rule.max_form_documents(n_documents)).alias("limit")
    limits = stage_with_shuffle_cleanup(
        mentions.groupBy("text_key").agg(limit), "limits"
    ).rows
    texts = pii_docs.select("text_key", "text", "entities").distinct()
    candidates = texts.join(limits, "text_key")
    blanked = _replace_spans(
        F.col("text"), F.col("entities"), lambda _, size: F.repeat(F.lit(" "), size)
    )
    candidates = with_pushdown_barrier(candidates, blanked=blanked)
    words = candidates.select(
        "text_key", "limit", F.inline(matches(F.col("blanked"), _WORD))
    )
    words = words.withColumn("form", F.lower("value")).drop("value")

    # Most words are too frequent to disclose anything, so drop them before joining with entities.
    staged = stage_with_shuffle_cleanup(
        _count_form_documents(documents, rule), "counts", total=F.sum("form_documents")
    )
    counts = staged.rows
    total = staged.metrics["total"] or 0
    is_prefix = F.col("form").endswith(_CUT)
    words = _filter_rare_forms(words, counts.where(~is_prefix), total)
    # A prefix is at least as frequent as its term, so the dropped words cannot have rare prefixes.
    prefixes = words.select(
        "text_key", "limit", rule.generalise(F.col("form")).alias("form")
    )
    prefixes = _filter_rare_forms(prefixes, counts.where(is_prefix), total)
    forms = words.drop("start", "end").unionByName(prefixes).drop("limit").distinct()
    disclosing = stage_with_shuffle_cleanup(
        _find_disclosing_forms(forms, mentions, n_documents, rule), "risky"
    ).rows

    term = F.col("value")
    generalised = rule.generalise(F.col("value"))
    flagged = words.join(
        disclosing, ["text_key", "form"], "left_semi"
    ).withColumnRenamed("form", "value")
    disclosing_prefixes = disclosing.where(is_prefix).withColumn(
        "removed", F.lit(TERM_PLACEHOLDER)
    )
    flagged = flagged.withColumn("form", generalised).join(
        disclosing_prefixes, ["text_key", "form"], "left"
    )
    is_too_short = F.length(term) <= rule.kept_letters
    replacement = F.when(is_too_short, TERM_PLACEHOLDER).otherwise(
        F.coalesce("removed", "form")
    )
    span = _build_span(F.struct("start", "end"), F.lit(TERM), replacement=replacement)
    return flagged.groupBy("text_key").agg(
        F.sort_array(F.collect_list(span)).alias("terms")
    )


def _extract_entity_mentions(pii_docs: DataFrame, rule: DisclosureRule) -> DataFrame:
    """Return `text_key, copies, entity, entity_documents, entity_texts` per entity and text.

    Entities that occur in exactly the same texts have identical statistics and share one `entity`
    ID. This avoids joining every word in an address directory once per address.
    """
    values = F.explode(F.array_distinct("entities.value")).alias("value")
    mentions = pii_docs.select("text_key", values).groupBy("text_key", "value")
    mentions = mentions.agg(F.count("*").alias("copies"))
    entities = mentions.groupBy("value").agg(
        F.bit_xor("text_key").alias("entity"),
        F.sum("copies").alias("entity_documents"),
        F.count("*").alias("entity_texts"),
    )
    frequent_entities = entities.where(F.col("entity_texts") >= rule.min_texts)
    return (
        skew_safe_join(mentions, frequent_entities, "value", "inner")
        .drop("value")
        .distinct()
    )


def _count_form_documents(documents: DataFrame, rule: DisclosureRule) -> DataFrame:
    """Return `form, form_documents` for terms and prefixes that occur in more than one document.

    The rule treats a missing count as one, so the many single-document forms can be omitted.
    """
    terms = F.array_distinct(
        F.regexp_extract_all(F.lower(to_valid_utf8()), F.lit(_WORD), 0)
    )
    doc_forms = let(
        terms, lambda arr: F.array_union(arr, F.transform(arr, rule.generalise))
    )
    all_forms = repartition_small_input(documents).select(
        F.explode(doc_forms).alias("form")
    )
    counts = all_forms.groupBy("form").agg(F.count("*").alias("form_documents"))
    return counts.where(F.col("form_documents") > 1)


def _filter_rare_forms(df: DataFrame, counts: DataFrame, total: int) -> DataFrame:
    """Keep rows whose `form` occurs in at most `limit` documents, and add `form_documents`.

    Most rows have a common form. Those counts are broadcast, so only the other rows are shuffled.
    Since the counts sum to at most `total`, fewer than `_MAX_COMMON_FORMS` are common in any corpus.
    """
    is_short = F.octet_length("form") <= _MAX_COMMON_BYTES
    is_common = is_short & (F.col("form_documents") > total // _MAX_COMMON_FORMS)
    within_limit = F.coalesce("form_documents", F.lit(1)) <= F.col("limit")
    df = df.join(F.broadcast(counts.where(is_common)), "form", "left")
    df = stage_with_shuffle_cleanup(df.where(within_limit), "sifted").rows

    has_count = F.isnotnull("form_documents")
    unmatched = df.where(~has_count).drop("form_documents")
    unmatched = skew_safe_join(unmatched, counts.where(~is_common), "form").where(
        within_limit
    )
    return df.where(has_count).unionByName(
        stage_with_shuffle_cleanup(unmatched, "rare").rows
    )


def _find_disclosing_forms(
    forms: DataFrame, mentions: DataFrame, n_documents: int, rule: DisclosureRule
) -> DataFrame:
    """Return `text_key, form` for each term or prefix that discloses an entity in that text."""
    # Prune forms too frequent to disclose an entity even if they occurred in all of its texts.
    can_disclose = rule.is_broken(
        F.col("entity_documents"), F.col("entity_texts"), n_documents
    )
    cooccurrences = forms.join(mentions, "text_key").where(can_disclose)
    cooccurrences = stage_with_shuffle_cleanup(cooccurrences, "meetings").rows
    pairs = cooccurrences.groupBy(cooccurrences.drop("text_key", "copies").columns)
    pairs = pairs.agg(
        rule.is_broken(F.sum("copies"), F.count("*"), n_documents).alias("discloses")
    )
    disclosing = skew_safe_join(
        cooccurrences, pairs.where("discloses"), ["entity", "form"], "left_semi"
    )
    return disclosing.select("text_key", "form").distinct()


def _build_span(bounds: Column, kind: Column, **extra_fields: Column) -> Column:
    fields = {
        "start": bounds["start"],
        "end": bounds["end"],
        "kind": kind,
    } | extra_fields
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _replace_spans(
    text: Column, spans: Column, replace_fn: Callable[[Column, Column], Column]
) -> Column:
    """Replace the part of each span not covered by earlier spans with `replace_fn(span, size)`."""

    def rebuild_text(chars: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(chars, start + 1, F.greatest(end - start, F.lit(0))), ""
            )

        def build_segment(span: Column, number: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, number - 1), F.lit(0))
            size = span["end"] - F.greatest(span["start"], prev_end)
            return F.when(
                size > 0,
                F.concat(slice_text(prev_end, span["start"]), replace_fn(span, size)),
            )

        tail = slice_text(F.array_max(max_ends), F.size(chars))
        return F.concat_ws("", F.transform(sorted_spans, build_segment), tail)

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        parts = F.struct(F.split(text, "").alias("chars"), max_ends.alias("reached"))
        return let(
            parts,
            lambda bound: rebuild_text(bound["chars"], sorted_spans, bound["reached"]),
        )

    return let(F.sort_array(spans), replace_sorted_spans)
