"""Resumable LLM translation of text columns in large tables, built on Spark."""

from sparklingo.errors import (
    ColumnChoiceError,
    IncompleteResultError,
    MissingSplitError,
)
from sparklingo.functions.cleanup import clean_output, strip_echo
from sparklingo.functions.prompts import custom_prompt, render_prompt
from sparklingo.functions.tokens import SubwordTokenizer, WordTokenizer
from sparklingo.models import CausalLanguageModel, Model, Reply, Request, StandInModel
from sparklingo.operators.budget import token_budget
from sparklingo.operators.generate import generate
from sparklingo.operators.translate import Translator, translate_columns
from sparklingo.plans.job import TranslationJob, translate_dataset
from sparklingo.plans.result import RunResult
from sparklingo.session import build_session
from sparklingo.sources.publish import publish_dataset, read_published, release_path
from sparklingo.sources.splits import read_split, require_split, snapshot_dataset

__all__ = [
    "CausalLanguageModel",
    "ColumnChoiceError",
    "IncompleteResultError",
    "MissingSplitError",
    "Model",
    "Reply",
    "Request",
    "RunResult",
    "StandInModel",
    "SubwordTokenizer",
    "TranslationJob",
    "Translator",
    "WordTokenizer",
    "build_session",
    "clean_output",
    "custom_prompt",
    "generate",
    "publish_dataset",
    "read_published",
    "read_split",
    "release_path",
    "render_prompt",
    "require_split",
    "snapshot_dataset",
    "strip_echo",
    "token_budget",
    "translate_columns",
    "translate_dataset",
]
