"""Build model prompts and format the model's replies for reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwire.functions.dates import format_iso_seconds
from turnwire.functions.json_text import json_string
from turnwire.functions.numbers import plain_decimal
from turnwire.functions.text import fill_template, concat_ordered
from turnwire.operators.selection import has_header
from turnwire.schemas import REPORT_COLUMNS, SheetColumn
from turnwire.services.calling import TRANSIENT_OUTCOMES
from turnwire.sources.settings import MAX_CONTEXT_CHARS, Settings

# Prompt templates and fallback messages for failed calls.
_ANALYSIS_PROMPT_TEMPLATE = (
    "You are a financial analyst.\nCONTEXT: %s\nNEWS SUMMARY: %s\nDATA: %s\nTASK: %s"
)
LOOKUP_INSTRUCTIONS = (
    "For each company below, choose the words that would find its news best: the name that journalists use, without "
    "its legal form, and its best-known brand where that helps. Answer with nothing but a JSON array of objects that "
    'have the keys "Symbol" and "SearchQuery".\nCOMPANIES: '
)
_RETRIES_EXHAUSTED_MESSAGE = (
    "Content generation failed due to API errors after multiple retries."
)
_UNEXPECTED_ERROR_PREFIX = "An unexpected error occurred: "


def serialize_signals(runs: DataFrame, resolved_signals: DataFrame) -> DataFrame:
    """Serialize each run's selected signals as a compact JSON array of its sheet's report columns and search terms."""
    json_fields = [
        F.when(
            has_header(column.header),
            F.concat(F.lit(f'"{column.header}":'), _json_value(column)),
        )
        for column in REPORT_COLUMNS
    ]
    search_query = F.concat(F.lit('"SearchQuery":'), json_string("search_query"))
    json_object = F.concat(
        F.lit("{"), F.concat_ws(",", *json_fields, search_query), F.lit("}")
    )
    entries_by_run = (
        resolved_signals.join(runs.select("run_id", "headers"), "run_id")
        .groupBy("run_id")
        .agg(
            F.expr("count(*) AS selected_rows"),
            concat_ordered(json_object, "pos", ",").alias("entries"),
        )
    )
    return runs.join(entries_by_run, "run_id", "left").selectExpr(
        "run_id",
        "coalesce(selected_rows, 0) AS selected_rows",
        "concat_ws('', '[', entries, ']') AS data_json",
    )


def _json_value(column: SheetColumn) -> Column:
    if column.type == "double":
        return F.coalesce(plain_decimal(column.name), F.lit("null"))
    return json_string(
        format_iso_seconds(column.name)
        if column.type == "timestamp_ntz"
        else column.name
    )


def build_lookup_requests(selected: DataFrame) -> DataFrame:
    """Build one ``full_prompt`` per run with a selected symbol, requesting a search term for each company."""
    companies = F.expr(
        "sort_array(collect_set(named_struct('Symbol', symbol, 'Company Name', company_name)))"
    )
    prompt = F.concat(
        F.lit(LOOKUP_INSTRUCTIONS), F.to_json(companies, {"ignoreNullFields": "false"})
    )
    return (
        selected.filter("symbol IS NOT NULL")
        .groupBy("run_id")
        .agg(prompt.alias("full_prompt"))
    )


def explode_prompts(runs: DataFrame, settings: Settings) -> DataFrame:
    """Explode each run into one row per ``prompt_no``."""
    return runs.selectExpr(
        "*",
        f"explode(array_remove(sequence(0, {settings.prompt_count}), 0)) AS prompt_no",
    )


def build_analysis_requests(
    digests: DataFrame, serialized_signals: DataFrame, settings: Settings
) -> DataFrame:
    """Build one ``full_prompt`` per run and prompt from the primer, digest, signal data and task.

    The primer and digest are truncated to fit; the signal data and task are included in full.
    """
    context = digests.join(serialized_signals, "run_id").selectExpr(
        "run_id",
        "data_json",
        f"left(digest, {MAX_CONTEXT_CHARS}) AS news",
        f"length(digest) > {MAX_CONTEXT_CHARS} AS digest_cut",
    )
    full_prompt = fill_template(
        _ANALYSIS_PROMPT_TEMPLATE,
        F.lit(settings.primer),
        "news",
        "data_json",
        "prompt_text",
    )
    run_prompts = explode_prompts(context, settings).join(settings.prompts, "prompt_no")
    return run_prompts.select(
        "run_id", "prompt_no", "title", full_prompt.alias("full_prompt"), "digest_cut"
    )


def format_responses(replies: DataFrame) -> DataFrame:
    """Map each prompt's final reply to a ``status`` (``ok``, ``exhausted`` or ``error``) and display ``response``."""
    status = (
        F.when(F.expr("outcome = 'ok'"), "ok")
        .when(F.col("outcome").isin(*TRANSIENT_OUTCOMES), "exhausted")
        .otherwise("error")
    )
    response_sql = f"""CASE status WHEN 'ok' THEN nvl(reply, '') WHEN 'exhausted' THEN '{_RETRIES_EXHAUSTED_MESSAGE}'
        ELSE '{_UNEXPECTED_ERROR_PREFIX}' || nvl(reply, '') END"""
    return replies.withColumn("status", status).selectExpr(
        "run_id", "prompt_no", "status", "attempts", f"{response_sql} AS response"
    )
