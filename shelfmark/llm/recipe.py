"""Production settings shared by the standalone jobs and the corpus pipeline."""

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.byte_bpe import Vocabulary
from shelfmark.llm.corpus import read_table
from shelfmark.llm.toxicity import ToxicityModel, fit_toxicity

# Source weights cycle through 3, 1, 2. The total budget is 1.5x the corpus size, with at most two epochs per source.
MIX_CONFIG = {"weights": (3, 1, 2), "budget": 1.5, "max_epochs": 2}

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


@dataclass(frozen=True)
class HoldoutFold:
    """Holdout split for a label column. Rows where ``crc32(doc_id) % parts == remainder`` are excluded from training."""

    column: str
    parts: int
    remainder: int

    def held_out(self) -> Column:
        return (F.crc32(F.col("doc_id").cast("string")) % self.parts).eqNullSafe(
            self.remainder
        )

    def training_labels(self, labels: DataFrame) -> DataFrame:
        return labels.filter(~self.held_out()).select(
            "doc_id", F.col(self.column).alias("label")
        )


TOXICITY_FOLD = HoldoutFold("toxic", parts=5, remainder=0)
QUALITY_FOLD = HoldoutFold("quality", parts=3, remainder=1)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels = TOXICITY_FOLD.training_labels(read_table(spark, data_dir, "labels"))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    vocabulary_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocabulary_dir:
        raise FileNotFoundError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return Vocabulary.from_ranks(os.path.join(vocabulary_dir, VOCABULARY_FILE))
