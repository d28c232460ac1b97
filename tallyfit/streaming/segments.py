"""Assign incoming shoppers to segments using a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyfit.operators.cluster.segments import SegmentModel
from tallyfit.plans.segments import (
    INCOME,
    SPENDING,
    build_reference_model,
    read_shopper_points,
    filter_valid_shoppers,
)
from tallyfit.sources.tables import stream_table
from tallyfit.storage import OutputFolder
from tallyfit.streaming.sinks import drain


def maintain_segment_profile(
    shoppers: DataFrame, model_dir: str, output: OutputFolder
) -> DataFrame:
    """Append labelled points to ``shoppers``, then update and return the segment sizes and means in ``profile``."""
    model = SegmentModel.load(OutputFolder(output.spark, model_dir))
    shoppers_table = output.table("shoppers")
    profile_table = output.table("profile")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_aggs = shoppers_table.append(batch_df, batch_id).selectExpr(
            "segment",
            "1L AS n_points",
            f"{INCOME} AS mean_income",
            f"{SPENDING} AS mean_spending",
        )
        if profile_table.exists(as_of=batch_id - 1):
            partial_aggs = partial_aggs.unionByName(
                profile_table.read(as_of=batch_id - 1)
            )
        weighted_means = (
            expr(f"sum(n_points * {name}) / sum(n_points) AS {name}")
            for name in ("mean_income", "mean_spending")
        )
        profile_table.replace(
            partial_aggs.groupBy("segment").agg(
                F.sum("n_points").alias("n_points"), *weighted_means
            ),
            batch_id,
        )

    drain(
        model.assign(filter_valid_shoppers(shoppers)).drop("squared_distance"),
        output,
        "profile",
        process_batch,
    )
    return profile_table.read()


def stream_segment_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the size and means of each reference segment from the shopper stream.

    The scaling parameters are saved on the first run and stay fixed afterwards.
    """
    output = OutputFolder(spark, output_dir)
    if not SegmentModel.is_saved(output):
        build_reference_model(read_shopper_points(spark, data_dir)).save(output)
    return maintain_segment_profile(
        stream_table(spark, data_dir, "shoppers"), output.path, output
    )
