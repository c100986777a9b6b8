"""Jobs that train a model on the valid table, save it and report evaluation metrics.

Predictive models use a temporal train/test split to reflect how they are used in production.
"""

import logging
import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake import tables
from wardlake.models import (
    forecast,
    harmonization,
    matching,
    readmission_risk,
    segments,
    stay_length,
)
from wardlake.plans.pathways import READMISSION_WINDOW
from wardlake.sources import scratch
from wardlake.sources.journal import RunJournal
from wardlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAY_LENGTH_MODEL = "stay_length"
READMISSION_MODEL = "readmission_risk"

_STAGE_SAVED = "saved"


@dataclass(frozen=True)
class ModelEvaluation:
    """A model's `predictions` on held-out data and its evaluation metrics (`figures`)."""

    predictions: DataFrame
    figures: dict[str, float | None]


@scratch.scope()
def train_stay_length(warehouse: Warehouse, test_from: date) -> ModelEvaluation:
    """Train on stays admitted before `test_from`, evaluate on the rest, and save the model."""
    valid = warehouse.read(tables.VALID)
    is_test = F.to_date("admit_datetime") >= test_from
    train_set = valid.where(~is_test)
    model = stay_length.train(train_set)
    predictions = scratch.materialize(stay_length.predict(model, valid.where(is_test)))
    evaluation = ModelEvaluation(
        scratch.promote_to_parent_scope(predictions),
        stay_length.evaluate(predictions, train_set),
    )
    _save_model(warehouse, STAY_LENGTH_MODEL, model, evaluation)
    return evaluation


@scratch.scope()
def train_readmission_risk(
    warehouse: Warehouse, test_from: date, test_to: date
) -> ModelEvaluation:
    """Train the model, evaluate it on discharges from `test_from` to `test_to`, and save it.

    Training uses only discharges whose readmission window closed before `test_from`.
    """
    discharges = scratch.materialize(
        readmission_risk.build_labelled_discharges(warehouse.read(tables.VALID))
    )
    discharge_date = F.to_date("discharge_datetime")
    model = readmission_risk.train(
        discharges.where(discharge_date < test_from - READMISSION_WINDOW)
    )
    test_set = discharges.where(discharge_date.between(test_from, test_to))
    predictions = scratch.materialize(readmission_risk.predict(model, test_set))
    evaluation = ModelEvaluation(
        scratch.promote_to_parent_scope(predictions),
        readmission_risk.evaluate(predictions),
    )
    _save_model(warehouse, READMISSION_MODEL, model, evaluation)
    return evaluation


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest saved version of a model, for use with its module's `predict`."""
    journal = RunJournal(warehouse, name)
    if not (version := journal.latest_run(_STAGE_SAVED)):
        raise LookupError(f"namespace {warehouse.namespace} has no {name} model")
    return PipelineModel.load(
        f"{warehouse.folder}/{journal.facts(version, _STAGE_SAVED)['path']}"
    )


@scratch.scope()
def forecast_admissions(warehouse: Warehouse, start: date) -> ModelEvaluation:
    """Write each tenant's four-week forecast from `start` and evaluate it on available actuals."""
    warehouse.replace(
        tables.FORECAST, forecast.forecast(warehouse.read(tables.VALID), start)
    )
    predictions = warehouse.read(tables.FORECAST)
    evaluation = ModelEvaluation(predictions, forecast.evaluate(predictions))
    log.info(
        "forecast of %s from %s: %s", warehouse.namespace, start, evaluation.figures
    )
    return evaluation


def segment_patients(warehouse: Warehouse) -> DataFrame:
    """Write the segment profiles and return each patient's segment assignment."""
    segmented = segments.segment_patients(warehouse.read(tables.VALID))
    warehouse.replace(tables.SEGMENT_PROFILES, segments.summarize_segments(segmented))
    return segmented


def match_patients(warehouse: Warehouse) -> DataFrame:
    """Write all scored links so uncertain matches can be reviewed, and return resolved persons."""
    valid = warehouse.read(tables.VALID)
    with scratch.scope():
        links, model = matching.score_links(valid)
        link_count = warehouse.replace(tables.PATIENT_MATCHES, links)
    log.info("scored %d links in %s with %s", link_count, warehouse.namespace, model)
    return matching.resolve_persons(valid, warehouse.read(tables.PATIENT_MATCHES))


def map_categories(warehouse: Warehouse) -> int:
    """Write the mapping from tenant labels to canonical categories and return its row count."""
    mapping = harmonization.build_category_mapping(warehouse.read(tables.VALID))
    return warehouse.replace(tables.CATEGORY_MAP, mapping)


def _save_model(
    warehouse: Warehouse, name: str, model: PipelineModel, evaluation: ModelEvaluation
) -> None:
    """Save a new model version, registering it as the latest only after the write completes."""
    path = f"_models/{name}/{uuid.uuid4().hex}"
    model.save(f"{warehouse.folder}/{path}")
    journal = RunJournal(warehouse, name)
    journal.record(
        journal.next_run(_STAGE_SAVED), _STAGE_SAVED, path=path, **evaluation.figures
    )
    log.info(
        "saved the %s model of %s: %s", name, warehouse.namespace, evaluation.figures
    )
