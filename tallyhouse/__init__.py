"""Curate, publish, audit and analyse coded household-survey answers with PySpark."""

from tallyhouse.questionnaire import HOUSEHOLD
from tallyhouse.spec import Bands, Codebook, Field, Spec

__all__ = ["HOUSEHOLD", "Bands", "Codebook", "Field", "Spec"]
