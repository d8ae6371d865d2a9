"""Registry of the jobs exposed by the CLI."""

from __future__ import annotations

from tallyard.loads import (
    accounts,
    derived_erasure,
    erasure,
    export,
    hits,
    offers,
    orders,
    overview,
    retention,
    settlements,
)
from tallyard.models import accounts as account_models
from tallyard.models import categories, logistics, recommendations, reviews
from tallyard.plans.catalogue import (
    baskets,
    prices,
    promotions,
    ratings,
    sales,
    spelling,
    titles,
)
from tallyard.plans.customers import accounts as account_reports
from tallyard.plans.customers import risk, value
from tallyard.plans.events import activity
from tallyard.plans.inventory import costs, ledger, replenishment
from tallyard.plans.parcels import fulfilment, tracking
from tallyard.plans.quality import drift, feeds, integrity, profile
from tallyard.plans.retrieval import terms, vectors
from tallyard.plans.web import attribution, behaviour, graphs, sketches, traffic
from tallyard.plans.wholesale import orders as wholesale_orders
from tallyard.plans.wholesale import revenue
from tallyard.streaming import landing, parcels, purchases, visitors
from tallyard.streaming import offers as offer_streams
from tallyard.streaming import traffic as traffic_streams

# Jobs that take a SparkSession and the input data directory, and return a DataFrame.
JOBS_BY_CATEGORY = {
    "loads": [
        settlements.settlement_ingest,
        offers.offers_ingest,
        orders.orders_upsert,
        accounts.accounts_apply_changes,
        accounts.accounts_history,
        orders.order_facts_build,
        orders.daily_revenue_refresh,
        settlements.payment_reconciliation,
        overview.account_overview_build,
        export.orders_export,
        retention.hits_retention,
        erasure.account_erasure,
        derived_erasure.derived_tables_erasure,
    ],
    "quality": [
        integrity.integrity_report,
        integrity.feed_integrity_report,
        feeds.feed_delays,
        feeds.order_status_flow,
        feeds.json_member_profile,
        drift.hits_drift_report,
        profile.column_profile,
        profile.column_profile_approx,
    ],
    "wholesale": [
        revenue.segment_top_orders,
        revenue.pricing_summary,
        revenue.region_supplier_revenue,
        revenue.promo_share,
        revenue.revenue_rollup,
        revenue.top_parts_per_brand,
        revenue.small_quantity_revenue,
        wholesale_orders.orders_without_lines,
        wholesale_orders.monthly_trend,
        wholesale_orders.status_by_month,
        wholesale_orders.customer_churn,
    ],
    "events": [
        activity.event_windows,
        activity.purchase_asof_view,
        activity.click_to_purchase,
        activity.props_typed,
    ],
    "web": [
        behaviour.sessions,
        behaviour.funnel,
        behaviour.search_outcomes,
        behaviour.weekly_retention,
        behaviour.experiment_readout,
        traffic.canonical_url_traffic,
        traffic.error_spikes,
        traffic.suspected_crawlers,
        attribution.channel_attribution,
        attribution.markov_attribution,
        graphs.identity_clusters,
        graphs.product_pagerank,
        sketches.rolling_visitors_approx,
        sketches.load_time_quantiles,
        sketches.frequent_searches,
        sketches.audience_overlap,
    ],
    "customers": [
        value.rfm_scores,
        value.cohort_lifetime_value,
        value.repurchase_curve,
        risk.order_risk_signals,
        account_reports.account_snapshot_diff,
        account_reports.referral_trees,
    ],
    "catalogue": [
        sales.abc_classes,
        sales.category_rollup,
        baskets.bought_together,
        baskets.frequent_itemsets,
        baskets.product_communities,
        promotions.promotion_periods,
        promotions.order_line_promotions,
        promotions.promotion_uplift,
        ratings.product_ratings,
        titles.product_match_pairs,
        titles.product_match_groups,
        titles.product_search,
        spelling.search_spelling_fixes,
        prices.offer_price_series,
    ],
    "inventory": [
        ledger.stock_balances,
        ledger.stockout_periods,
        ledger.fifo_allocation,
        costs.receipt_costs_eur,
        costs.cost_of_goods,
        costs.stock_ageing,
        replenishment.replenishment_plan,
    ],
    "parcels": [
        tracking.carrier_transit_times,
        tracking.parcel_route_variants,
        tracking.parcels_in_transit,
        fulfilment.order_milestones,
        fulfilment.hub_dwell_times,
    ],
    "retrieval": [
        terms.tfidf_terms,
        vectors.knn_exact,
        vectors.knn_approx,
    ],
    "models": [
        recommendations.recommend_products,
        account_models.repeat_purchase_model,
        account_models.account_segments,
        reviews.review_sentiment_model,
        reviews.review_topics,
        logistics.transit_time_model,
        logistics.demand_forecast,
        categories.product_category_model,
    ],
    "replayed streams": [
        traffic_streams.stream_dedup,
        traffic_streams.stream_windows,
        traffic_streams.stream_trending_products,
        visitors.stream_user_state,
        visitors.stream_sessions,
        purchases.stream_interval_join,
        purchases.stream_abandoned_carts,
        parcels.stream_stalled_parcels,
        offer_streams.stream_best_offer,
    ],
}
JOBS = {job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs}

# Jobs that merge one batch into stored tables, each paired with its source feed.
MERGE_JOBS = {
    "hits": (hits.merge_hits, "web_hits"),
    "recent_hits": (retention.merge_recent_hits, "web_hits"),
    "payments": (settlements.merge_settlements, "settlement_lines"),
    "offers": (offers.merge_offers, "offer_messages"),
    "orders": (orders.merge_orders, "shop_orders"),
    "daily_revenue": (orders.merge_daily_revenue, "shop_orders"),
    "account_history": (accounts.merge_history, "account_changes"),
    "daily_visitors": (sketches.add_daily_visitors, "web_hits"),
}

# Streaming jobs, each paired with its source feed.
STREAMING_JOBS = {
    "accounts": (accounts.mirror_accounts, "account_changes"),
    "landed_events": (landing.land_stream, "events"),
    "distinct_hits": (traffic_streams.deduplicate_hits, "web_hits"),
    "hourly_hits": (traffic_streams.count_hits_hourly, "web_hits"),
    "trending_products": (traffic_streams.rank_trending_products, "web_hits"),
    "visitors": (visitors.track_visitors, "web_hits"),
    "sessions": (visitors.build_sessions, "web_hits"),
    "clicks_to_purchases": (purchases.match_clicks_to_purchases, "web_hits"),
    "abandoned_carts": (purchases.alert_abandoned_carts, "web_hits"),
    "stalled_parcels": (parcels.watch_parcels, "parcel_scans"),
    "best_offers": (offer_streams.keep_best_offers, "offer_messages"),
}
