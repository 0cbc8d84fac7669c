"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.analytics.state import ShopState
from vaultloom.functions.measures import damped, total
from vaultloom.shop import CUSTOMERS
from vaultloom.sources.scratch import materialize_and_count

RFM_COLUMNS = ("recency_days", "n_orders", "revenue")


def compute_rfm(state: ShopState, year: int) -> DataFrame:
    """Compute RFM metrics for each known customer who ordered in the year, with recency measured at year end."""
    return (
        state.sales("customer_id", "order_date")
        .filter(F.year("order_date") == year)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(date(year, 12, 31)), F.max("order_date")).alias(
                "recency_days"
            ),
            F.count("*").alias("n_orders"),
            total("amount").alias("revenue"),
        )
        .join(
            state.history(CUSTOMERS).select("customer_id").distinct(),
            "customer_id",
            "left_semi",
        )
    )


def assign_segments(rfm: DataFrame, n_segments: int) -> DataFrame:
    """Add a `segment` column using k-means on standardized RFM metrics, log-scaled so high spenders do not dominate.

    Segments are numbered by ascending centroid revenue, so labels stay roughly comparable across runs.
    """
    rfm, n_customers = materialize_and_count(rfm)
    if n_customers == 0:
        return rfm.withColumn("segment", F.lit(0))
    features = rfm.withColumn(
        "logs", array_to_vector(F.array(*map(damped, RFM_COLUMNS)))
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    model = Pipeline(
        stages=[scaler, KMeans(k=n_segments, seed=0, maxIter=100, tol=5e-3)]
    ).fit(features)
    centroid_revenues = [
        centroid[RFM_COLUMNS.index("revenue")]
        for centroid in model.stages[-1].clusterCenters()
    ]
    clusters_by_revenue = sorted(
        range(len(centroid_revenues)), key=centroid_revenues.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_revenue), F.col("prediction")) - 1
    return model.transform(features).select(
        *rfm.columns, segment.cast("int").alias("segment")
    )
