"""DataFrame -> DataFrame operators of the trip job."""
from .demand import forecast_zone_demand, occupied_taxis_by_hour
from .enrich import (
    attach_zones,
    decode_codes,
    decode_times,
    decode_trips,
    derive_flags,
    enrich_trips,
    enriched_layout,
    reshape_columns,
)
from .fares import estimate_fares
from .lineage import project_clean, run_time, stamp_lineage
from .lookup import (
    DuplicateDimensionKey,
    code_table,
    lookup_dimension,
    lookup_payment_type,
    lookup_zone_names,
    prepare_dimension,
)
from .quality import (
    candidate_condition,
    dedup_trips,
    disposition_totals,
    drop_null_required,
    filter_positive_duration,
    filter_valid,
    quarantine_invalid,
    rule_checks,
    survivor_order,
    track_rejections,
    with_rule_outcome,
    with_trip_duration,
)
from .reports import (
    OUTLIER_MEASURES,
    approx_daily_distinct_routes,
    approx_zone_speed_quantiles,
    daily_trip_summary,
    hourly_zone_demand,
    monthly_revenue_by_payment_type,
    profile_raw_trips,
    route_outlier_trips,
    zone_pair_trip_counts,
)

__all__ = [
    "DuplicateDimensionKey",
    "approx_daily_distinct_routes",
    "approx_zone_speed_quantiles",
    "attach_zones",
    "candidate_condition",
    "code_table",
    "daily_trip_summary",
    "decode_times",
    "decode_codes",
    "decode_trips",
    "derive_flags",
    "dedup_trips",
    "disposition_totals",
    "drop_null_required",
    "enrich_trips",
    "enriched_layout",
    "filter_positive_duration",
    "filter_valid",
    "lookup_dimension",
    "lookup_payment_type",
    "lookup_zone_names",
    "prepare_dimension",
    "project_clean",
    "quarantine_invalid",
    "OUTLIER_MEASURES",
    "estimate_fares",
    "forecast_zone_demand",
    "occupied_taxis_by_hour",
    "hourly_zone_demand",
    "route_outlier_trips",
    "monthly_revenue_by_payment_type",
    "profile_raw_trips",
    "rule_checks",
    "reshape_columns",
    "run_time",
    "stamp_lineage",
    "survivor_order",
    "track_rejections",
    "with_rule_outcome",
    "with_trip_duration",
    "zone_pair_trip_counts",
]
