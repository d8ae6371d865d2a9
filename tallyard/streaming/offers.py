"""Track the cheapest offer for each product from the stream of seller messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.loads.offers import parse_offers
from tallyard.operators.ranking import get_latest_per_key
from tallyard.sources.batches import BACKFILL_BATCHES
from tallyard.sources.scratch import materialize
from tallyard.sources.store import Store
from tallyard.sources.tables import load
from tallyard.streaming.runner import StreamingJob, stream_to_store, replay

STANDING_OFFERS = "standing_offers"
BEST_OFFERS = "best_offers"

OFFER_KEY = ("sku", "seller")
MESSAGE_ORDER = ("received_at", "message_id")


def keep_best_offers(messages: DataFrame, out_dir: str) -> StreamingJob:
    """Maintain the `best_offers` table of each product's cheapest in-stock offer. Sold-out products are deleted.

    When the cheapest seller raises the price or sells out, the next cheapest offer takes over. Each seller's
    latest offer is therefore stored in `standing_offers`, and every product in the batch is recomputed.
    """
    return stream_to_store(messages, out_dir, _merge_best_offers)


def stream_best_offer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Replay the archived offer messages as a stream and return each product's final cheapest in-stock offer."""
    messages = load(spark, data_dir, "offer_messages")
    return Store(spark, replay(keep_best_offers, messages, out_dir, batches)).read(
        BEST_OFFERS
    )


def _merge_best_offers(store: Store, messages: DataFrame) -> None:
    parsed_df = materialize(
        parse_offers(messages).select(
            *OFFER_KEY, *MESSAGE_ORDER, "price_cents", "stock", "reason"
        )
    )
    incoming_df = parsed_df.where(
        F.col("reason").isNull() & F.col("stock").isNotNull()
    ).drop("reason")
    existing_df = store.read_matching(
        STANDING_OFFERS, incoming_df.select("sku"), like=incoming_df
    )
    candidates_df = incoming_df.withColumn("is_new", F.lit(True)).unionByName(
        existing_df, allowMissingColumns=True
    )
    latest_offers_df = materialize(
        get_latest_per_key(candidates_df, OFFER_KEY, MESSAGE_ORDER)
    )
    store.upsert(
        STANDING_OFFERS, latest_offers_df.where("is_new").drop("is_new"), key=OFFER_KEY
    )

    best_offers_df = (
        latest_offers_df.where(F.col("stock") > 0)
        .groupBy("sku")
        .agg(
            F.min(F.struct("price_cents", "seller", "stock")).alias("best"),
            F.count("*").alias("live_offers"),
        )
        .select("sku", "best.seller", "best.price_cents", "best.stock", "live_offers")
    )
    sold_out_df = latest_offers_df.where(F.col("stock") == 0).select("sku").distinct()
    store.upsert(BEST_OFFERS, best_offers_df, key=["sku"], clearing=sold_out_df)
