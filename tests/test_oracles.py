"""Every query with a SQL statement returns that statement's rows, on the regular
tables and on the small tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from taxilake.plans import analytics as A
from taxilake.plans import analytics_sql as AS
from taxilake.plans import api_trips as P
from taxilake.plans import api_trips_sql as PS
from taxilake.plans import audits as U
from taxilake.plans import interval as I
from taxilake.plans import interval_sql as IS
from taxilake.plans import occupancy, quarantine, targets
from taxilake.plans import warehouse as W
from taxilake.plans import warehouse_sql as WS
from tests.oracle import assert_matches

CASES = [
    ("stage_green_trips", W.stage_green_trips_job, WS.STAGE_GREEN_TRIPS_SQL, False),
    ("stage_yellow_trips", W.stage_yellow_trips_job, WS.STAGE_YELLOW_TRIPS_SQL, False),
    ("stage_fhv_trips", W.stage_fhv_trips_job, WS.STAGE_FHV_TRIPS_SQL, False),
    ("union_trips", W.union_trips_job, WS.UNION_TRIPS_SQL, False),
    ("enrich_dedup_trips", W.enrich_dedup_trips_job, WS.ENRICH_DEDUP_TRIPS_SQL, False),
    ("build_trip_fact", W.build_trip_fact_job, WS.BUILD_TRIP_FACT_SQL, False),
    ("monthly_zone_revenue", W.monthly_zone_revenue_job, WS.MONTHLY_ZONE_REVENUE_SQL, False),
    ("annual_zone_revenue", W.annual_zone_revenue_job, WS.ANNUAL_ZONE_REVENUE_SQL, True),
    ("monthly_service_trips", W.monthly_service_trips_job, WS.MONTHLY_SERVICE_TRIPS_SQL, False),
    ("mart_row_count", W.mart_row_count_job, WS.MART_ROW_COUNT_SQL, False),
    ("dim_zones", W.dim_zones_job, WS.DIM_ZONES_SQL, False),
    ("dim_vendors", W.dim_vendors_job, WS.DIM_VENDORS_SQL, False),
    ("trips_under_way", occupancy.trips_under_way_job, WS.TRIPS_UNDER_WAY_SQL, False),
    ("build_warehouse_targets", targets.build_warehouse_targets_job, WS.BUILD_WAREHOUSE_TARGETS_SQL, False),
    ("quarantine_landed_trips", quarantine.quarantine_landed_trips_job, WS.QUARANTINE_LANDED_TRIPS_SQL, False),
    ("short_trip_count", A.short_trip_count_job, AS.SHORT_TRIP_COUNT_SQL, False),
    ("longest_trip_distance", A.longest_trip_distance_job, AS.LONGEST_TRIP_DISTANCE_SQL, False),
    ("top_pickup_zone_on_day", A.top_pickup_zone_on_day_job, AS.TOP_PICKUP_ZONE_ON_DAY_SQL, False),
    ("largest_tip_dropoff_zone", A.largest_tip_dropoff_zone_job, AS.LARGEST_TIP_DROPOFF_ZONE_SQL, False),
    ("table_row_count", A.table_row_count_job, AS.TABLE_ROW_COUNT_SQL, False),
    ("zero_fare_count", A.zero_fare_count_job, AS.ZERO_FARE_COUNT_SQL, False),
    ("trips_on_day", A.trips_on_day_job, AS.TRIPS_ON_DAY_SQL, False),
    ("longest_trip_hours", A.longest_trip_hours_job, AS.LONGEST_TRIP_HOURS_SQL, False),
    ("least_frequent_zones", A.least_frequent_zones_job, AS.LEAST_FREQUENT_ZONES_SQL, True),
    ("rows_by_file_year", A.rows_by_file_year_job, AS.ROWS_BY_FILE_YEAR_SQL, False),
    ("rows_by_file_month", A.rows_by_file_month_job, AS.ROWS_BY_FILE_MONTH_SQL, False),
    ("load_audit", U.load_audit_job, AS.LOAD_AUDIT_SQL, False),
    ("late_arrivals_by_file", U.late_arrivals_by_file_job, AS.LATE_ARRIVALS_BY_FILE_SQL, False),
    ("source_freshness", U.source_freshness_job, AS.SOURCE_FRESHNESS_SQL, False),
    ("clean_yellow_interval", I.clean_yellow_interval_job, IS.CLEAN_YELLOW_INTERVAL_SQL, False),
    ("clean_green_interval", I.clean_green_interval_job, IS.CLEAN_GREEN_INTERVAL_SQL, False),
    ("clean_fhv_interval", I.clean_fhv_interval_job, IS.CLEAN_FHV_INTERVAL_SQL, False),
    ("daily_trips_report", I.daily_trips_report_job, IS.DAILY_TRIPS_REPORT_SQL, False),
    ("ingest_paged_api", P.ingest_paged_api_job, PS.INGEST_PAGED_API_SQL, False),
    ("refresh_api_trips", P.refresh_api_trips_job, PS.REFRESH_API_TRIPS_SQL, False),
    ("api_dataset_time_range", P.api_dataset_time_range_job, PS.API_DATASET_TIME_RANGE_SQL, False),
    ("api_credit_card_share", P.api_credit_card_share_job, PS.API_CREDIT_CARD_SHARE_SQL, False),
    ("api_total_tips", P.api_total_tips_job, PS.API_TOTAL_TIPS_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(request, spark, folder, name, job, sql, ordered):
    base = request.getfixturevalue(folder)
    assert_matches(job(spark, base), base, sql, ordered=ordered)
