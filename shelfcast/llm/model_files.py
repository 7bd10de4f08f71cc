"""Save and load fitted models as JSON files so they can be reused across corpora."""

import json

from pyspark.sql import SparkSession

from shelfcast.sources.files import exists, read_text, write_text


def save_model_fields(
    spark: SparkSession, path: str, kind: type, **fields: object
) -> None:
    """Write a model's fields, including NumPy values, as JSON to any path Spark can write to."""
    write_text(
        spark,
        path,
        json.dumps(
            {"kind": kind.__name__, **fields}, default=lambda values: values.tolist()
        ),
    )


def load_model_fields(spark: SparkSession, path: str, kind: type) -> dict:
    """Load the fields written by ``save_model_fields`` and validate the model type. Arrays are returned as lists."""
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no model at {path}.")
    fields = json.loads(read_text(spark, path))
    if fields.pop("kind", None) != kind.__name__:
        raise ValueError(f"{path} does not hold a {kind.__name__}.")
    return fields
