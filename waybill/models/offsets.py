"""A linear model with per-group offsets, such as one per seller.

Seller IDs have too high a cardinality to use as features, so their offsets are stored in a separate
lookup table and joined to the orders.
"""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull

from waybill.operators.joins import lookup_join
from waybill.storage.tables import SnapshotTable


def compute_shrunk_offsets(
    df: DataFrame, group_col: str, residual: Column, weight: Column, prior_weight: float
) -> DataFrame:
    """Compute each group's mean residual, shrunk toward 0 more for groups with less data."""
    offset = F.sum(residual) / (F.sum(weight) + prior_weight)
    return (
        df.filter(isnotnull(group_col)).groupBy(group_col).agg(offset.alias("offset"))
    )


@dataclass(frozen=True)
class OffsetModel:
    """A fitted Spark ML pipeline that outputs ``baseline``, plus a table of per-group offsets."""

    stages: PipelineModel
    offsets: DataFrame

    def save(self, path: str) -> None:
        """Save the model. The offsets are written last and act as the commit marker."""
        self.stages.write().overwrite().save(f"{path}/stages")
        SnapshotTable(self.offsets.sparkSession, f"{path}/offsets").replace(
            self.offsets
        )

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return SnapshotTable(spark, f"{path}/offsets").version() is not None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OffsetModel":
        """Load a model written by ``save``."""
        offsets = SnapshotTable(spark, f"{path}/offsets").read()
        return cls(PipelineModel.load(f"{path}/stages"), offsets)

    def score(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Add score (baseline plus the group's offset, if any) and requested pipeline outputs."""
        output_cols = [*df.columns, *extra_cols]
        scored = self.stages.transform(df).select(*output_cols, "baseline")
        with_offsets = lookup_join(scored, self.offsets, self.offsets.columns[0])
        return with_offsets.select(
            *output_cols, expr("baseline + zeroifnull(offset) AS score")
        )
