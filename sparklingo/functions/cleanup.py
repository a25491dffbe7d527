"""Post-process model output: strip the prompt echo and triple quotes, and repair legacy results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparklingo.functions.prompts import RESPONSE_MARKER, TRIPLE_QUOTE
from sparklingo.functions.text import strip


def contains_echo(raw: Column, echo: Column) -> Column:
    """Check whether `raw` contains the literal `echo`. A null or empty `echo` never matches."""
    return F.coalesce((echo != "") & raw.contains(echo), F.lit(False))


def strip_echo(raw: Column, echo: Column) -> Column:
    """Return the text after the first literal match of `echo`, or `raw` if there is no match."""
    # Slicing by byte offset avoids three scans of the string to count its characters.
    start = F.octet_length(F.call_function("substring_index", raw, echo, F.lit(1)))
    suffix = F.substr(raw.cast("binary"), start + F.octet_length(echo) + 1).cast(
        "string"
    )
    return F.when(contains_echo(raw, echo), suffix).otherwise(raw)


def clean_output(text: Column) -> Column:
    """Remove all triple quotes, then strip leading and trailing whitespace."""
    return strip(F.replace(text, F.lit(TRIPLE_QUOTE)))


def strip_response_marker(translation: Column) -> Column:
    """Remove a single leading response marker from a saved translation."""
    suffix = F.substr(translation, F.lit(len(RESPONSE_MARKER) + 1))
    return F.when(translation.startswith(RESPONSE_MARKER), suffix).otherwise(
        translation
    )


def repair_translation(translation: Column) -> Column:
    """Remove leftover prompt text from a translation, returning a struct (fix, repaired).

    Stripping the echo only up to the source text normally leaves the response marker (fix
    "marker"). If the source text also occurs in the instructions, the rest of the prompt is left
    too (fix "prompt"). Other translations are unchanged.
    """

    def build_result(fix: str, repaired: Column) -> Column:
        return F.struct(F.lit(fix).alias("fix"), repaired.alias("repaired"))

    prompt_end = F.lit("\n" + RESPONSE_MARKER)
    without_marker = build_result("marker", strip(strip_response_marker(translation)))
    without_prompt = build_result("prompt", strip(strip_echo(translation, prompt_end)))
    return (
        F.when(translation.startswith(RESPONSE_MARKER), without_marker)
        .when(translation.contains(prompt_end), without_prompt)
        .otherwise(build_result("none", translation))
    )
