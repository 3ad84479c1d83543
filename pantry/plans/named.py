"""Run a canned report by its title, as a report picker in a UI would."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pantry.plans import feeds, insights, reports

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "Providers and receivers per city": reports.city_provider_receiver_counts,
    "Provider type contributing the most food": reports.top_provider_type_by_quantity,
    "Providers in a city": reports.providers_in_city_search,
    "Receivers with the most claims": reports.top_receivers_by_claims,
    "Total quantity available": reports.total_quantity_available,
    "Location with the most listings": reports.top_location_by_listings,
    "Listings per food type": reports.listings_per_food_type,
    "Claims per food item": reports.claims_per_food_name,
    "Provider with the most completed claims": reports.top_provider_by_completed_claims,
    "Claim status percentages": reports.claim_status_percentage,
    "Average quantity claimed per receiver": reports.avg_claimed_quantity_per_receiver,
    "Most claimed meal type": reports.top_meal_type_by_claims,
    "Quantity donated per provider": reports.quantity_per_provider_name,
    "Most common provider type": reports.top_provider_type_by_count,
    "Most common receiver name": reports.top_receiver_name_by_count,
    "Most listed meal type": reports.top_meal_type_listed,
    "Food items ranked by claims": reports.food_rank_by_claims,
    "Unclaimed quantity per food item": reports.unclaimed_quantity_per_food,
    "Top five locations by completed claims": reports.top5_locations_completed,
    "Claims per provider and status": reports.provider_status_breakdown,
    "Distinct foods per provider": reports.distinct_foods_per_provider,
    "Average quantity per food type": reports.avg_quantity_per_food_type,
    "Claims per day": reports.claims_per_day,
    "Stock at risk of expiring": insights.expiring_unclaimed_stock,
    "Provider scorecard": insights.provider_scorecard,
    "Claim status shares": feeds.claim_status_share,
    "Waste per provider type": insights.waste_by_provider_type,
    "Receiver activity": insights.receiver_activity,
    "City supply and demand": insights.city_supply_demand_balance,
    "Listings that drew claims, per provider type": insights.listing_claim_coverage,
    "Demand per receiver type": insights.demand_by_receiver_type,
    "Claim lead time before expiry": insights.claim_lead_time_by_food_type,
    "Local claims per city": insights.local_claim_share_by_city,
    "Food name spelling variants": insights.food_name_variants,
}

DEFAULT_TITLE = "Provider with the most completed claims"


def run_named_report(spark: SparkSession, path: str, title: str = DEFAULT_TITLE, text: str | None = None) -> DataFrame:
    """The rows of the report called ``title`` (see ``REPORTS``); ``text`` is what a search report looks for."""
    try:
        report = REPORTS[title]
    except KeyError:
        raise KeyError(f"unknown report {title!r}; choose one of: {', '.join(REPORTS)}") from None
    if text is None:
        return report(spark, path)
    if "text" not in inspect.signature(report).parameters:
        raise ValueError(f"report {title!r} doesn't search for a text")
    return report(spark, path, text=text)
