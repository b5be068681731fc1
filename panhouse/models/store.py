"""Model persistence: each model is a directory with fitted artifacts and `card.json` metadata.

The model card is written last, so its presence marks the model as complete.
"""

import json
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from panhouse.sources import files

# Default training cutoff (exclusive) for the named queries.
SEASON_CUTOFF = date(2026, 9, 4)


def save_model_card(spark: SparkSession, model_path: str, **metadata: Any) -> None:
    """Write the model card, marking the saved model as complete."""
    files.write_text(
        spark, files.join(model_path, "card.json"), json.dumps(metadata, indent=2)
    )


def load_model_card(spark: SparkSession, model_path: str) -> dict[str, Any]:
    """Load a saved model's metadata from its model card."""
    text = files.read_text(spark, files.join(model_path, "card.json"))
    if text is None:
        raise FileNotFoundError(f"there is no finished model at {model_path}")
    return json.loads(text)
