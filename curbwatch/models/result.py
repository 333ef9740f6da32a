"""The result type shared by all models."""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelResult:
    """A model's output rows and evaluation metrics. A metric is None if there is no data to compute it from."""

    rows: DataFrame
    quality: dict[str, Any]

    def reported(self, model_name: str) -> DataFrame:
        """Log the metrics and return the output rows."""
        logger.info("%s: %s", model_name, self.quality)
        return self.rows
