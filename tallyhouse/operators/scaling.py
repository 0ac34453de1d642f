"""Z-score standardisation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, when

from tallyhouse.operators.checkpoints import Checkpoint, checkpoint


def standardise(df: DataFrame, features: Mapping[str, str]) -> Checkpoint:
    """Checkpoint ``df`` and add a z-score for each ``{output column: input column}``.

    Uses the population standard deviation, which MLlib's scaler does not support. A constant
    column scores 0.
    """

    def build_moments(column: str):
        value = col(column).cast("double")
        stddev = when(F.min(value) < F.max(value), stddev_pop(value))
        return array(avg(value), stddev)

    source = checkpoint(
        df, **{name: build_moments(column) for name, column in features.items()}
    )
    z_scores = {
        name: (
            (col(features[name]).cast("double") - mean) / stddev if stddev else lit(0.0)
        )
        for name, (mean, stddev) in source.observed.items()
    }
    return Checkpoint(source.rows.withColumns(z_scores), source.count, source.observed)
