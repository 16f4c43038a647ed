"""Rating prediction on Apache Spark: prepare, split, fit, tune, score, diagnose and recommend."""

from starcast.models.additive import AdditiveModel, fit_additive_model
from starcast.models.age_curve import fit_age_curve
from starcast.models.calibration import CalibratedModel, calibrate
from starcast.models.features import as_catalogue
from starcast.models.neighbours import find_similar_movies
from starcast.operators.splits import draw_folds, hold_out, split_three_ways
from starcast.plans.archive import RatingArchive, archive_ratings, update_archive
from starcast.plans.full_run import run_from_text
from starcast.plans.train import train_and_validate
from starcast.sources.dumps import TextDump
from starcast.sources.layout import Layout
from starcast.sources.store import Store

__version__ = "0.3.0"

__all__ = [
    "AdditiveModel",
    "CalibratedModel",
    "Layout",
    "RatingArchive",
    "Store",
    "TextDump",
    "archive_ratings",
    "as_catalogue",
    "calibrate",
    "draw_folds",
    "fit_additive_model",
    "fit_age_curve",
    "hold_out",
    "run_from_text",
    "split_three_ways",
    "train_and_validate",
    "update_archive",
]
