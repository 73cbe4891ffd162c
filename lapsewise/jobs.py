"""Registry of runnable jobs."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from lapsewise.plans.cohorts import jobs as cohorts
from lapsewise.plans.cohorts import report
from lapsewise.plans.evaluation import jobs as evaluation
from lapsewise.plans.extracts import jobs as extracts
from lapsewise.plans.features import jobs as features
from lapsewise.plans.ingest import jobs as ingest
from lapsewise.plans.labels import jobs as labels
from lapsewise.plans.profiling import jobs as profiling
from lapsewise.plans.sampling import jobs as sampling
from lapsewise.plans.scoring import jobs as scoring
from lapsewise.plans.sequences import jobs as sequences
from lapsewise.plans.training import backtest, retraining
from lapsewise.plans.training import jobs as training
from lapsewise.plans.tuning import jobs as tuning
from lapsewise.streaming import jobs as streaming

Job = Callable[..., DataFrame]

_MODULES = (
    ingest,
    extracts,
    labels,
    sampling,
    features,
    sequences,
    training,
    retraining,
    backtest,
    tuning,
    scoring,
    evaluation,
    profiling,
    cohorts,
    report,
    streaming,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_jobs() -> dict[str, Job]:
    """Return all churn jobs, keyed by name."""
    return discover_jobs(*_MODULES)
