"""Queries for prompt rendering, token budgets and cost estimation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklingo.functions import prompts
from sparklingo.functions.tokens import DEFAULT_MAX_TOKENS, SubwordTokenizer
from sparklingo.operators import budget
from sparklingo.operators.reshape import unpivot_to_cells
from sparklingo.operators.runs import build_requested_prompts
from sparklingo.queries import sql
from sparklingo.queries.presets import make_dry_run_translator
from sparklingo.sources.splits import SPLIT_KEY
from sparklingo.sources.tables import TEXT_COLUMNS, read_table, read_tables

_LANGUAGES = ("English", "Vietnamese")


def render_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the built-in instruction prompt for each cell, inserting its text verbatim."""
    cells_df = unpivot_to_cells(
        read_table(spark, data_dir, "dataset_rows"), ["row_id"], TEXT_COLUMNS
    )
    prompt = prompts.render_prompt(F.col("text"), *_LANGUAGES)
    return cells_df.select("row_id", "column_name", prompt.alias("prompt"))


BUILT_IN_PROMPTS_SQL = f"""
SELECT row_id, column_name, {sql.prompt("cell")} AS prompt FROM {sql.CELLS}
"""


def custom_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each problem's prompts from the templates and languages requested by the runs."""
    input_dfs = read_tables(
        spark, data_dir, "translation_runs", "prompt_templates", "dataset_rows"
    )
    return build_requested_prompts(*input_dfs, F.col("problem"))


_TEMPLATE_TOKEN = r"'(?s)\{text\}|\{src\}|\{trg\}|.'"
REQUESTED_PROMPTS_SQL = f"""
SELECT DISTINCT row_id, template_id, src_language, trg_language,
    CASE WHEN problem IS NOT NULL THEN array_to_string([
        CASE part WHEN '{{text}}' THEN problem WHEN '{{src}}' THEN src_language
            WHEN '{{trg}}' THEN trg_language ELSE part END
        FOR part IN regexp_extract_all(body, {_TEMPLATE_TOKEN})], '') END AS prompt
FROM translation_runs r JOIN prompt_templates USING (template_id)
JOIN dataset_rows d ON {sql.RUN_ROW_JOIN_CONDITION}
WHERE contains(body, '{{text}}')
"""


def token_budget_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the token budget remaining after each cell's prompt, counting words as tokens."""
    source_df = read_table(spark, data_dir, "dataset_rows", spread=True)
    cells_df = unpivot_to_cells(source_df, ["row_id"], TEXT_COLUMNS)
    return budget.token_budget(cells_df, F.col("text"), *_LANGUAGES).drop("text")


WORD_BUDGETS_SQL = f"""
SELECT row_id, column_name, {sql.prompt_tokens("cell")} AS prompt_tokens,
    if(prompt_tokens > 8000, 0, 8000 - prompt_tokens) AS max_new_tokens,
    prompt_tokens < 8000 AS fits
FROM {sql.CELLS}
"""


def token_budget_subwords(
    spark: SparkSession, data_dir: str, vocab_path: str | None = None
) -> DataFrame:
    """Check each document's prompt against the token limit using a subword tokenizer.

    `vocab_path` defaults to the 32k SentencePiece model in `$TOKENIZER_DIR`.
    """
    vocab_path = vocab_path or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    documents_df = read_table(spark, data_dir, "documents", spread=True).select(
        "doc_id", "text"
    )
    tokenizer = SubwordTokenizer(vocab_path)
    budgets_df = budget.token_budget(
        documents_df, F.col("text"), *_LANGUAGES, tokenizer=tokenizer
    )
    return budgets_df.drop("text")


def preflight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's model workload, null, blank and over-budget cells, and at-risk rows."""
    source_df = read_table(spark, data_dir, "dataset_rows", spread=True)
    translator = make_dry_run_translator(max_tokens=DEFAULT_MAX_TOKENS)
    return budget.build_preflight_report(
        source_df, TEXT_COLUMNS, translator, ["row_id"], SPLIT_KEY
    )


PREFLIGHT_SQL = f"""
WITH cells AS (
    SELECT dataset, config, split, {sql.prompt_tokens("cell")} AS tokens, CASE
        WHEN cell IS NULL THEN 'null' WHEN {sql.is_blank("cell")} THEN 'blank'
        WHEN tokens >= 8000 THEN 'long' ELSE 'call' END AS kind
    FROM {sql.CELLS}),
risky AS (
    SELECT dataset, config, split, count(*) AS n_rows FROM {sql.NUMBERED_ROWS}
    GROUP BY dataset, config, split, chunk_no
    HAVING bool_or(coalesce(problem, '') = '' OR coalesce(solution, '') = ''))
SELECT dataset, config, split, count(*) // 2 AS n_rows,
    count(*) FILTER (kind = 'null') AS null_cells, count(*) FILTER (kind = 'blank') AS blank_cells,
    count(*) FILTER (kind = 'long') AS over_budget_cells,
    count(*) FILTER (kind = 'call') AS model_calls,
    coalesce(sum(tokens) FILTER (kind = 'call'), 0)::BIGINT AS prompt_tokens,
    coalesce(any_value(lost), 0)::BIGINT AS rows_at_risk
FROM cells
LEFT JOIN (SELECT dataset, config, split, sum(n_rows) AS lost FROM risky GROUP BY ALL)
    USING (dataset, config, split)
GROUP BY ALL
"""


def approx_prompt_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prompt length quantiles per split name and column, to help choose a token limit."""
    source_df = read_table(spark, data_dir, "dataset_rows", spread=True)
    return budget.approx_prompt_lengths(
        source_df, TEXT_COLUMNS, make_dry_run_translator(), ["split"]
    )


def approx_model_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of model calls after deduplicating texts, per dataset and overall."""
    return budget.approx_model_calls(
        read_table(spark, data_dir, "dataset_rows"), TEXT_COLUMNS
    )
