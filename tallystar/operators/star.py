"""Build the star schema, two dimensions and a fact table, from clean feed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, current_timestamp, struct

from tallystar.operators.ordered import add_row_numbers
from tallystar.schemas import DIM_PARTNER, FACT_EXTRACT, drop_fields


def dim_partner(clean: DataFrame, order_column: str = "source_row_id") -> DataFrame:
    """Build the partner dimension from each partner's latest name and type, even if `Unknown`.

    Ties are broken by the greatest name, then type. Deduplicating name and type variants first
    keeps the pass over all rows a hash aggregate; taking the max of a struct requires a sort.
    """
    variants = clean.groupBy(*DIM_PARTNER.names).agg(
        F.max(order_column).alias("last_seen")
    )
    latest = F.max(struct("last_seen", "partner_name", "partner_type")).alias("latest")
    return (
        variants.groupBy("partner_id")
        .agg(latest)
        .select("partner_id", "latest.partner_name", "latest.partner_type")
    )


def campaign_names(clean: DataFrame) -> DataFrame:
    """Return the distinct campaigns in the clean rows as `campaign_name`."""
    return clean.select(col("campaign").alias("campaign_name")).distinct()


def dim_campaign(clean: DataFrame) -> DataFrame:
    """Build the campaign dimension, with surrogate keys from 1 in code-point order of the names."""
    return add_row_numbers(campaign_names(clean), "campaign_id", ["campaign_name"])


def with_campaign_ids(clean: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Look up `campaign_id` and select the fact columns, except `fact_id` and `loaded_at`.

    Pass a stored dimension so that Spark knows its size and can broadcast it if it is small.
    """
    campaign_lookup = campaigns.withColumnRenamed("campaign_name", "campaign")
    projected = clean.select(
        "campaign", *drop_fields(FACT_EXTRACT, "campaign_id").names
    )
    return projected.join(campaign_lookup, "campaign").select(*FACT_EXTRACT.names)


def fact_performance(clean: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Build one fact per clean row, keeping duplicates, with a gapless `fact_id` in source order."""
    order_by = [asc_nulls_last(name) for name in FACT_EXTRACT.names]
    fact = add_row_numbers(with_campaign_ids(clean, campaigns), "fact_id", order_by)
    return fact.withColumn("loaded_at", current_timestamp())
