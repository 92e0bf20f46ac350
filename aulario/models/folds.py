"""K-fold assignment, so that each row is scored by a model that was not trained on its label."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

NUM_FOLDS = 5


def assign_fold(key: str, num_folds: int = NUM_FOLDS) -> Column:
    """Assign each row to a fold by hashing its key, so the split is deterministic across runs."""
    return pmod(xxhash64(key), lit(num_folds)).cast("int")
