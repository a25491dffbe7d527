"""Cell translation without a shuffle: build prompts, run inference, strip echoes, clean output."""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from sparklingo import errors
from sparklingo.functions.cleanup import clean_output, strip_echo
from sparklingo.functions.names import column
from sparklingo.functions.prompts import DEFAULT_TEMPLATE, Template, custom_prompt
from sparklingo.functions.text import has_content
from sparklingo.functions.tokens import DEFAULT_MAX_TOKENS, Tokenizer, WordTokenizer
from sparklingo.models import Model
from sparklingo.operators.generate import InferenceConfig

PROMPTS_COL = "_prompts"
RESULTS_COL = "_results"
_RESPONSES_COL = "_replies"


@dataclass(frozen=True, eq=False)
class Translator:
    """Settings and column expressions for translating a cell.

    The source and target languages are free text, or columns if they vary by row.

    A null cell returns null and a blank cell returns "", without calling the model. A prompt that
    leaves no room for output under `max_tokens` (None for no limit) is not sent either. Such a
    cell, like one whose inference fails or whose output is truncated, returns null and an error
    code. Text is never shortened to fit.

    `compatibility` enables the legacy behavior used for older datasets. The echoed prompt is
    stripped at the first match of the cell text, so results usually start with "### Response:".
    Truncated output is kept, whitespace-only cells are sent, and null or empty cells are errors.
    """

    model: Model
    src: str | Column
    trg: str | Column
    template: Template = DEFAULT_TEMPLATE
    max_tokens: int | None = DEFAULT_MAX_TOKENS
    tokenizer: Tokenizer = WordTokenizer()
    batch_size: int = 1
    compatibility: bool = False

    def __post_init__(self) -> None:
        if any(
            isinstance(language, str) and not language.strip()
            for language in (self.src, self.trg)
        ):
            raise ValueError("The source and target language cannot be blank.")
        if self.batch_size < 1 or (self.max_tokens is not None and self.max_tokens < 1):
            raise ValueError("The batch size and the token limit must be at least 1.")

    @property
    def fingerprint(self) -> str:
        """A hash of every setting that can affect a translation, which excludes the batch size."""
        template = self.template
        src = str(self.src)
        trg = str(self.trg)
        template_text = (
            template("{text}", src, trg) if callable(template) else str(template)
        )
        settings = [
            [self.model.fingerprint, self.compatibility],
            [src, trg, template_text],
            [self.tokenizer.fingerprint, self.max_tokens],
        ]
        return hashlib.sha256(json.dumps(settings).encode()).hexdigest()[:16]

    @property
    def prompts_need_python(self) -> bool:
        """Whether building a prompt or counting its tokens requires a Python worker."""
        return callable(self.template) or not isinstance(self.tokenizer, WordTokenizer)

    def output_name(self, source_column: str) -> str:
        """Return the output column name, `<source column>_<target language>`."""
        if not isinstance(self.trg, str):
            raise TypeError(
                "Naming a translated column needs one fixed target language."
            )
        return f"{source_column}_{self.trg}"

    def prompt(self, cell: Column) -> Column:
        """Build the cell's prompt, or null if the cell needs no model call."""
        text = F.when(self._needs_call(cell), cell)
        return custom_prompt(text, self.src, self.trg, self.template)

    def prompt_tokens(self, cell: Column) -> Column:
        """Count the tokens in the cell's prompt."""
        text = F.when(self._needs_call(cell), cell)
        return self.tokenizer.count_prompt(text, self.src, self.trg, self.template)

    def within_limit(self, prompt: Column) -> Column:
        """Return the prompt, or null if it leaves no room for output under the token limit."""
        if self.max_tokens is None:
            return prompt
        return F.when(self.tokenizer.fits(prompt, self.max_tokens), prompt)

    def replies(self, prompts: Column, *, as_one_batch: bool = False) -> Column:
        """Return the model's response to each prompt in an array.

        Each use of the returned expression runs inference again.
        """
        batch_size = None if as_one_batch else self.batch_size
        should_strip_echo = self.model.echoes_prompt and not self.compatibility
        config = InferenceConfig(
            self.model, batch_size, self.max_tokens, should_strip_echo
        )
        return config.replies(prompts, self.trg)

    def translation(self, cell: Column, response: Column) -> Column:
        """Return the cell's cleaned translation. `response` is null if no prompt was sent."""
        text = response["text"]
        if self.compatibility and self.model.echoes_prompt:
            text = strip_echo(text, cell)
        cleaned = F.when(
            response.isNotNull() & self._fault(response).isNull(), clean_output(text)
        )
        if self.compatibility:
            return cleaned
        return cleaned.when(cell.isNotNull() & ~has_content(cell), "")

    def error(self, cell: Column, response: Column) -> Column:
        """Return the cell's error code, or null if it was translated or needs no translation."""
        error = F.when(response.isNotNull(), self._fault(response))
        error = error.when(self._needs_call(cell), errors.OVER_BUDGET)
        return error.otherwise(errors.EMPTY_CELL) if self.compatibility else error

    def _fault(self, response: Column) -> Column:
        error = response["error"]
        return F.when(error != errors.TRUNCATED, error) if self.compatibility else error

    def _needs_call(self, cell: Column) -> Column:
        return cell != "" if self.compatibility else has_content(cell)


def translate_columns(
    df: DataFrame,
    columns: Sequence[str],
    translator: Translator,
    errors_column: str | None = None,
) -> DataFrame:
    """Append `<column>_<target language>` for each selected column, in the order given.

    If `errors_column` is set, also add a map from column name to an (error, detail) struct for
    cells that could not be translated. Every action on the result calls the model again, so write
    it out before counting, sorting or reusing it.
    """
    validate_columns(df.schema, columns, translator)
    prompted_df = with_prompts(df, [column(name) for name in columns], translator)
    return translate_prompted_rows(prompted_df, columns, translator, errors_column)


def with_prompts(
    df: DataFrame, cells: Sequence[Column], translator: Translator
) -> DataFrame:
    """Add `_prompts`, an array with one prompt per cell, or null where nothing should be sent."""
    prompts = {
        f"_prompt_{index}": translator.prompt(cell) for index, cell in enumerate(cells)
    }
    prompt_array = F.array(*(translator.within_limit(F.col(name)) for name in prompts))
    return df.withColumns(prompts).withColumn(PROMPTS_COL, prompt_array).drop(*prompts)


def translate_prompted_rows(
    df: DataFrame,
    columns: Sequence[str],
    translator: Translator,
    errors_column: str | None = None,
    cached: Column | None = None,
) -> DataFrame:
    """Run the inference step of `translate_columns` on rows that already have `_prompts`.

    `cached` is an array with one entry per column: an existing translation, or null.
    """
    new_columns, error_entries = {}, []
    for index, name in enumerate(columns):
        cell = column(name)
        response = F.get(_RESPONSES_COL, index)
        translation = translator.translation(cell, response)
        error = translator.error(cell, response)
        if cached is not None:
            translation = F.coalesce(cached[index], translation)
            error = F.when(cached[index].isNull(), error)
        new_columns[translator.output_name(name)] = translation
        error_info = F.struct(error.alias("error"), response["detail"].alias("detail"))
        error_entries.append(
            F.when(error.isNotNull(), F.struct(F.lit(name), error_info))
        )
    if errors_column:
        new_columns[errors_column] = F.map_from_entries(
            F.array_compact(F.array(*error_entries))
        )
    responses_df = df.withColumn(_RESPONSES_COL, translator.replies(F.col(PROMPTS_COL)))
    return responses_df.withColumns(new_columns).drop(PROMPTS_COL, _RESPONSES_COL)


def translate_text(df: DataFrame, cell: Column, translator: Translator) -> DataFrame:
    """Translate one cell per row, adding its `translation` and, on failure, an `error` code."""
    response = F.get(_RESPONSES_COL, 0)
    return (
        with_prompts(df, [cell], translator)
        .withColumn(_RESPONSES_COL, translator.replies(F.col(PROMPTS_COL)))
        .withColumn("translation", translator.translation(cell, response))
        .withColumn("error", translator.error(cell, response))
        .drop(PROMPTS_COL, _RESPONSES_COL)
    )


def translate_list(
    df: DataFrame, cells: Column, translator: Translator, *, as_one_batch: bool = False
) -> DataFrame:
    """Add `_results`, with a (translation, error) struct for each string in an array.

    A null array gives null. With `as_one_batch`, each row's array is sent in a single model call.
    Spark cannot run Python UDFs inside higher-order functions, so callable templates and subword
    tokenizers are not supported.
    """
    if translator.prompts_need_python:
        raise ValueError(
            "Lists are translated with a template string and the word tokenizer."
        )

    def build_result(cell: Column, response: Column) -> Column:
        translation = translator.translation(cell, response)
        error = translator.error(cell, response)
        return F.struct(translation.alias("translation"), error.alias("error"))

    prompts = F.transform(
        F.transform("_cells", translator.prompt), translator.within_limit
    )
    return (
        df.withColumn("_cells", cells)
        .withColumn(
            _RESPONSES_COL, translator.replies(prompts, as_one_batch=as_one_batch)
        )
        .withColumn(RESULTS_COL, F.zip_with("_cells", _RESPONSES_COL, build_result))
        .drop("_cells", _RESPONSES_COL)
    )


def validate_columns(
    schema: StructType, columns: Sequence[str], translator: Translator
) -> None:
    """Raise if the selected columns cannot be translated. Case-insensitive, like Spark."""
    if isinstance(columns, str) or not columns:
        raise errors.ColumnChoiceError(
            "Choose the columns to translate as a non-empty list."
        )
    types = {field.name.lower(): field.dataType for field in schema}
    name_counts = Counter(str(name).lower() for name in columns)
    problems = []
    for name, count in name_counts.items():
        if name not in types:
            problems.append(f"{name!r} is unknown")
        elif not isinstance(types[name], StringType):
            problems.append(f"{name!r} holds {types[name].simpleString()}, not strings")
        if count > 1:
            problems.append(f"{name!r} is repeated")
        if translator.output_name(name).lower() in types:
            problems.append(f"{translator.output_name(name)!r} exists already")
    if problems:
        raise errors.ColumnChoiceError(
            f"Cannot translate these columns: {'; '.join(problems)}."
        )
