"""Language models: the base interface, a GPU-backed model, and stub models for dry runs."""

from sparklingo.models.base import Generate, Model, Reply, Request
from sparklingo.models.causal import CausalLanguageModel
from sparklingo.models.stand_in import STAND_IN, ParrotModel, StandInModel

__all__ = [
    "STAND_IN",
    "CausalLanguageModel",
    "Generate",
    "Model",
    "ParrotModel",
    "Reply",
    "Request",
    "StandInModel",
    "model_for",
]


def model_for(model_id: str, quantization: str = "none") -> Model:
    """Return the model for an ID or path. The ID "stand-in" selects the dry-run stub."""
    if model_id == STAND_IN:
        return StandInModel()
    return CausalLanguageModel(model_id, quantization)
