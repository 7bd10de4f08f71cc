"""Registry of all jobs, keyed by name."""

from shelfcast.plans import (
    accuracy,
    anomalies,
    baselines,
    boosting,
    deliveries,
    features,
    inventory,
    maintenance,
    matrices,
    preparation,
    profiling,
    publishing,
    quality,
    recursive,
    regression,
    retraining,
    seasonal,
    serving,
    stages,
    validation,
)
from shelfcast.streaming import live_sales, monitors

JOB_MODULES = [
    preparation,
    matrices,
    publishing,
    deliveries,
    quality,
    anomalies,
    maintenance,
    profiling,
    baselines,
    features,
    recursive,
    regression,
    seasonal,
    accuracy,
    inventory,
    live_sales,
    monitors,
    boosting,
    validation,
    serving,
    retraining,
    stages,
]

JOBS = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
