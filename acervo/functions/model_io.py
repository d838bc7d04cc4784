"""Request builders and response parsers for the hosted classification and embedding models."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from acervo.functions.columns import ColumnOrName, column, let
from acervo.functions.strict_json import parse_object, parse_struct, get_string
from acervo.functions.vectors import is_valid_vector

# Class labels, the word stems used to match them in model output, and request settings.
LEGISLATION = "legislacao"
SYSTEM = "sistema"
LABEL_STEMS = {"legisla": LEGISLATION, "sistema": SYSTEM}
LABEL_INSTRUCTION = (
    "Você é um classificador. Classifique o texto abaixo como 'legislacao' ou 'sistema'. "
    "Responda somente com o rótulo, sem explicações adicionais.\n\nTexto: "
)
LABEL_EXCERPT_CHARS = 1000
EMBEDDING_MODEL = "models/text-embedding-004"


def label_excerpt(text: ColumnOrName) -> Column:
    """Truncate the text to the prefix used as classifier input."""
    return F.substring(text, 1, LABEL_EXCERPT_CHARS)


def build_label_prompt(text: ColumnOrName) -> Column:
    return F.concat(F.lit(LABEL_INSTRUCTION), label_excerpt(text))


def build_label_request(text: ColumnOrName) -> Column:
    """Build the JSON body of a classification request; null for null text."""
    body = F.struct(F.array(_content(build_label_prompt(text))).alias("contents"))
    return F.when(F.isnotnull(text), F.to_json(body))


def build_embedding_request(text: ColumnOrName, model: str = EMBEDDING_MODEL) -> Column:
    """Build the JSON body of an embedding request for the full text; null for null text."""
    body = F.struct(
        F.lit(model).alias("model"), _content(column(text)).alias("content")
    )
    return F.when(F.isnotnull(text), F.to_json(body))


def is_error(status: ColumnOrName) -> Column:
    """Check whether a request got no response or an HTTP error status."""
    return F.isnull(status) | (column(status) >= 400)


def reply_vector(status: ColumnOrName, body: ColumnOrName) -> Column:
    """Extract a non-empty, finite embedding of any dimension from a response; otherwise null."""

    def null_if_invalid(embedding: Column) -> Column:
        return F.when(is_valid_vector(embedding), embedding)

    values = parse_struct(body, "embedding: struct<values: array<float>>")["embedding"][
        "values"
    ]
    return F.when(~is_error(status), let(values, null_if_invalid))


def reply_answer(status: ColumnOrName, body: ColumnOrName) -> Column:
    """Extract the text of the first candidate's first part; null on error or if missing."""
    path = "$.candidates[0].content.parts[0].text"
    return F.when(
        ~is_error(status), let(parse_object(body), lambda resp: get_string(resp, path))
    )


def recognised_label(
    answer: ColumnOrName, stems: Mapping[str, str] = LABEL_STEMS
) -> Column:
    """Return the label for the first of `stems` found in the lowercased answer, or null."""
    lowercased = F.lower(answer)
    return F.coalesce(
        *(F.when(lowercased.contains(stem), label) for stem, label in stems.items())
    )


def normalize_label(
    answer: ColumnOrName, stems: Mapping[str, str] = LABEL_STEMS, default: str = SYSTEM
) -> Column:
    """Map a free-text answer to a label, falling back to `default` if missing or unrecognized."""
    return F.coalesce(recognised_label(answer, stems), F.lit(default))


def _content(text: Column) -> Column:
    return F.struct(F.array(F.struct(text.alias("text"))).alias("parts"))
