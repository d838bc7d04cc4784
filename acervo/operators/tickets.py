"""Parse LLM result files into ticket fields, render passages and build ticket reports."""

from functools import reduce
from operator import add
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.functions import strict_json
from acervo.functions.dates import utc_day, utc_week_start
from acervo.functions.text import strip
from acervo.operators.relational import (
    skew_safe_join,
    repartition_small_input,
    with_pushdown_barrier,
)
from acervo.storage.scratch import stage

# The JSON path to a result file's summary, the summary's keys, and the passage template. The
# template, misspellings included, must not change or new vectors will not match the stored ones.
ARGUMENTS_PATH = "$.response.body.choices[0].message.tool_calls[0].function.arguments"
QUESTION = "pergunta_principal"
ANALYSIS = "analise_pergunta"
GUIDANCE = "orientacao_fornecida"
STATUS = "status_resolucao"
STEPS = "roteiro_resolucao"
FIELDS = (QUESTION, ANALYSIS, GUIDANCE, STATUS, STEPS)
PASSAGE_TEMPLATE = (
    "Para resolver dúvidas que se parecam com essa pergunta: {pergunta_principal}\n"
    "Você deve analisar que: {analise_pergunta}\n"
    "E nossos atendentes humanos forneceram a seguinte orientação: {orientacao_fornecida}\n"
    "Para resolver ela nós temos esse possível roteiro de Resoulção: {roteiro_resolucao}"
    "E como status da resolução temos: {status_resolucao}"
)
RESOLVED = "resolvido"

_EMPTY_JSON = r"^(null|false|\[]|\{}|-?0(\.0)?)$"


def json_files(files: DataFrame) -> DataFrame:
    return files.where(F.col("source_file").endswith(".json"))


def parse_envelopes(files: DataFrame) -> DataFrame:
    """Add `envelope` (null unless the file is a single JSON object) and its `custom_id`."""
    parsed = with_pushdown_barrier(files, envelope=strict_json.parse_object("raw_json"))
    return parsed.withColumn(
        "custom_id", strict_json.get_string("envelope", "$.custom_id")
    )


def channel() -> Column:
    """Return the ticket's intake channel. Older files lack this field."""
    return strict_json.get_string("envelope", "$.channel")


def top_level_entries() -> Column:
    """Return the top-level entries of `envelope` as a string map, with nested values as JSON."""
    return F.try_variant_get("envelope", "$", "map<string,string>")


def parse_tool_call_arguments(files: DataFrame) -> DataFrame:
    """Add `parsed` and the five summary fields from the first tool call of each `.json` file.

    Strings are decoded and other values kept as compact JSON. A file that fails validation gets a
    `fault` struct with the `reason` and, if applicable, the invalid `field`.
    """
    arguments = strict_json.get_string("envelope", ARGUMENTS_PATH)
    envelopes = parse_envelopes(
        repartition_small_input(json_files(files), "source_file")
    )
    calls = envelopes.withColumn("_arguments", arguments)
    calls = with_pushdown_barrier(
        calls, _summary=strict_json.parse_object("_arguments")
    )
    values = {name: strict_json.get_variant("_summary", f"$.{name}") for name in FIELDS}
    with_errors = calls.withColumn(
        "_flaws", F.transform(F.array(*values.values()), _field_error)
    )
    validated = with_pushdown_barrier(
        with_errors, parsed=F.isnotnull("_summary"), fault=_first_validation_error()
    )
    text_columns = {name: _field_text(name, value) for name, value in values.items()}
    return validated.withColumns(text_columns).drop("_arguments", "_summary", "_flaws")


def render_ticket_text(
    tickets: DataFrame, template: str = PASSAGE_TEMPLATE
) -> DataFrame:
    """Add the rendered passage, `texto`, to parsed tickets. It is null for invalid tickets."""
    parts = []
    for literal, field_name, _, _ in Formatter().parse(template):
        parts += [F.lit(literal), F.col(field_name)] if field_name else [F.lit(literal)]
    return tickets.withColumn("texto", F.when(F.isnull("fault"), F.concat(*parts)))


def read_tickets(files: DataFrame) -> DataFrame:
    """Parse every `.json` file and render its passage."""
    return render_ticket_text(parse_tool_call_arguments(files))


def valid_tickets(tickets: DataFrame) -> DataFrame:
    """Return the tickets that passed validation."""
    return tickets.where(F.isnull("fault"))


def rejected_tickets(tickets: DataFrame) -> DataFrame:
    """Return `source_file, reason, field, raw_json` for the tickets that failed validation."""
    return tickets.where(F.isnotnull("fault")).select(
        "source_file", "fault.*", "raw_json"
    )


def resolution_status() -> Column:
    """Return the ticket's status, trimmed and lowercased, or null if it is blank."""
    return F.nullif(F.lower(strip(STATUS)), F.lit(""))


def is_resolved() -> Column:
    return resolution_status().eqNullSafe(RESOLVED)


def status_summary(tickets: DataFrame) -> DataFrame:
    """Count files and tickets per week and status, with each status's share of the week's files."""
    counts = (
        tickets.where("parsed")
        .groupBy(
            utc_week_start("modified_at").alias("week_start"),
            resolution_status().alias("status"),
        )
        .agg(
            F.count("*").alias("n_files"),
            F.count_distinct("custom_id").alias("n_tickets"),
        )
    )
    counts = stage(counts, "status-counts").rows
    weekly_totals = counts.groupBy("week_start").agg(
        F.sum("n_files").alias("week_files")
    )
    share = F.col("n_files") / F.col("week_files")
    return skew_safe_join(counts, weekly_totals, "week_start").select(
        *counts.columns, share.alias("share")
    )


def token_usage(tickets: DataFrame) -> DataFrame:
    """Aggregate token usage per day and model, including tokens wasted on invalid summaries."""
    token_counts = {
        token_type: F.zeroifnull(
            strict_json.get_integer("envelope", f"$.response.body.usage.{token_type}")
        )
        for token_type in ("prompt_tokens", "completion_tokens")
    }
    wasted_tokens = F.when(
        F.isnotnull("fault"), reduce(add, token_counts.values())
    ).otherwise(0)
    return (
        tickets.withColumn(
            "model", strict_json.get_string("envelope", "$.response.body.model")
        )
        .where(F.isnotnull("model"))
        .groupBy(utc_day("modified_at").alias("day"), "model")
        .agg(
            F.count("*").alias("n_files"),
            *(
                F.sum(tokens).alias(token_type)
                for token_type, tokens in token_counts.items()
            ),
            F.sum(wasted_tokens).alias("wasted_tokens"),
        )
    )


def _field_text(field_name: str, value: Column) -> Column:
    compact_json = F.when(
        value.isNotNull(), strict_json.get_compact_json("_arguments", field_name)
    )
    return F.when(strict_json.is_string(value), value.cast("string")).otherwise(
        compact_json
    )


def _field_error(value: Column) -> Column:
    """Return 'missing', 'empty' for an empty JSON value, or null. "0" and " " are not empty."""
    is_empty = F.when(
        strict_json.is_string(value), value.cast("string") == ""
    ).otherwise(F.to_json(value).rlike(_EMPTY_JSON))
    return F.when(value.isNull(), "missing").when(is_empty, "empty")


def _first_validation_error() -> Column:
    def first_field_with(error: str) -> Column:
        return F.get(
            F.lit(list(FIELDS)), F.array_position("_flaws", error).cast("int") - 1
        )

    missing_field = first_field_with("missing")
    empty_field = first_field_with("empty")
    reason = (
        F.when(F.isnull("envelope"), "bad_file")
        .when(F.isnull("_arguments"), "no_call")
        .when(F.isnull("_summary"), "bad_arguments")
        .when(missing_field.isNotNull(), "missing_field")
        .otherwise("empty_field")
    )
    invalid_field = F.coalesce(missing_field, empty_field)
    reported_field = F.when(F.isnotnull("_summary"), invalid_field)
    return F.when(
        invalid_field.isNotNull(),
        F.struct(reason.alias("reason"), reported_field.alias("field")),
    )
