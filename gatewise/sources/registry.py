"""Registry of published models: a run table whose records are complete bundles.

Metadata, scaler, feature order and tensors of a model form one record, so a
reader finds all of a model or nothing. Publishing an id again adds a version;
other models stay readable.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewise.operators import network as N
from gatewise.session import checkpoint_dir
from gatewise.sources.bundles import ModelBundle, bundles_from_tables

log = logging.getLogger(__name__)


def shared_registry(spark: SparkSession) -> str:
    """The registry that jobs use if they aren't told another: one folder of the shared one."""
    return f"{checkpoint_dir(spark).rstrip('/')}/model-registry"
