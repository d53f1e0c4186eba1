"""Office display attributes (colour and map layer)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import FALLBACK_COLOR, FALLBACK_LAYER

OFFICE_STYLES = "office_styles"


def read_office_styles(spark: SparkSession, path: str) -> DataFrame:
    """The office style dimension: office, color, map_layer, display_name."""
    return spark.read.parquet(path)


def with_office_style(df: DataFrame, styles: DataFrame, *, layer: bool = False,
                      color_fallback: str = FALLBACK_COLOR,
                      layer_fallback: str = FALLBACK_LAYER) -> DataFrame:
    """Adds ``color`` (and ``layer``) of the exactly equal office, else fallbacks.

    A NULL office matches nothing. How the small table is joined is left to adaptive
    execution, which knows its size.
    """
    cols = [F.col("office").alias("_style_office"), F.col("color").alias("_style_color")]
    if layer:
        cols.append(F.col("map_layer").alias("_style_layer"))
    dim = styles.select(*cols)
    joined = df.join(dim, F.col("office") == F.col("_style_office"), "left")
    joined = joined.withColumn("color", F.coalesce(F.col("_style_color"), F.lit(color_fallback)))
    if layer:
        joined = joined.withColumn("layer", F.coalesce(F.col("_style_layer"), F.lit(layer_fallback)))
    return joined.drop("_style_office", "_style_color", "_style_layer")
