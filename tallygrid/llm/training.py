"""Train/holdout splitting and size-limited sampling of training examples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit

from tallygrid.functions.draws import uniform
from tallygrid.plans.joins import lookup_join
from tallygrid.plans.workspace import checkpoint

NUM_FOLDS = 5


def held_out() -> Column:
    """Return whether ``doc_id`` is null or in the 20% holdout fold, whose labels are never used for training."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(True))


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    inverse_weight: Column | int = 1,
) -> DataFrame:
    """Deterministically sample at most ``max_examples`` labelled documents as ``doc_id``, ``label`` and ``text``.

    ``labels`` has ``doc_id`` and ``label``. Rows with a larger ``inverse_weight`` are less likely to be sampled. If
    an id has several labels or texts, the maximum is used. Only the sampled texts are shuffled.
    """
    priorities = labels.dropna().select(
        "doc_id", "label", (uniform(0, "doc_id") * inverse_weight).alias("turn")
    )
    priorities = priorities.groupBy("doc_id").agg(
        F.max("label").alias("label"), F.min("turn").alias("turn")
    )
    sampled_labels = checkpoint(
        priorities.orderBy("turn", "doc_id").limit(max_examples).drop("turn"),
        columnar=True,
    )
    examples = lookup_join(
        docs.select("doc_id", "text").dropna(),
        sampled_labels,
        ["doc_id"],
        max_rows=max_examples,
    )
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
