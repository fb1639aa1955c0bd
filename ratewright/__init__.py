"""Train and evaluate recommenders on tables of ratings, with Spark."""

from ratewright.models.als import Als, AlsParams
from ratewright.models.base import ColumnNames
from ratewright.models.baselines import ItemMean, Popularity
from ratewright.models.factors import FactorModel
from ratewright.models.neighbours import ItemNeighbours
from ratewright.operators.ratings import clean, narrow
from ratewright.plans.benchmark import ParamGrid, run_benchmark, run_sweep
from ratewright.plans.evaluation import evaluate_leave_one_out, evaluate_split
from ratewright.runtime.session import build_session
from ratewright.sources.text import read_ratings

__all__ = [
    "Als",
    "AlsParams",
    "ColumnNames",
    "FactorModel",
    "ItemMean",
    "ItemNeighbours",
    "ParamGrid",
    "Popularity",
    "build_session",
    "clean",
    "evaluate_leave_one_out",
    "evaluate_split",
    "narrow",
    "read_ratings",
    "run_benchmark",
    "run_sweep",
]
