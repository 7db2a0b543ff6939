"""Each table-based query equals its DuckDB statement as a multiset of rows."""

import pytest

from tests.compare import diff, duck, duck_rows, rows_of
from vidlake.plans import categories, joins, lines, notifications, profile, quality, trending
from vidlake.plans.reference_sql import EXACT_FOR_APPROXIMATE, SQL

QUERIES = {
    "typed_statistics": lines.typed_statistics,
    "quarantine_lines": lines.quarantine_lines,
    "video_day_latest": lines.video_day_latest,
    "dedupe_statistics": quality.dedupe_statistics,
    "header_drift_report": quality.header_drift_report,
    "file_load_audit": quality.file_load_audit,
    "column_profile": profile.column_profile,
    "late_line_audit": quality.late_line_audit,
    "category_dimension": categories.category_dimension,
    "category_title_conflicts": categories.category_title_conflicts,
    "unmatched_category_ids": joins.unmatched_category_ids,
    "regional_category_join": joins.regional_category_join,
    "redelivered_files": quality.redelivered_files,
    "parse_object_events": notifications.parse_object_events,
    "landing_latency": notifications.landing_latency,
    "notification_reconcile": notifications.notification_reconcile,
    "trending_streaks": trending.trending_streaks,
    "video_trending_summary": trending.video_trending_summary,
    "daily_view_gain": trending.daily_view_gain,
    "top_videos_per_region_day": trending.top_videos_per_region_day,
    "category_share_daily": trending.category_share_daily,
    "engagement_by_category": trending.engagement_by_category,
    "time_to_trend": trending.time_to_trend,
    "cross_region_spread": trending.cross_region_spread,
    "disabled_features_effect": trending.disabled_features_effect,
    "publish_hour_profile": trending.publish_hour_profile,
    "region_category_cube": trending.region_category_cube,
    "daily_rank_movement": trending.daily_rank_movement,
    "video_region_pivot": trending.video_region_pivot,
    "description_link_hosts": trending.description_link_hosts,
    "removed_videos": trending.removed_videos,
    "weekly_new_videos": trending.weekly_new_videos,
    "retention_curve": trending.retention_curve,
    "category_region_affinity": trending.category_region_affinity,
    "title_script_mix": trending.title_script_mix,
    "popularity_factors": trending.popularity_factors,
    "trending_to_peak_days": trending.trending_to_peak_days,
}

EXACT = sorted(n for n in QUERIES if n in SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.001"])
@pytest.mark.parametrize("name", EXACT)
def test_matches_reference_sql(spark, name, scale):
    from tests.conftest import data_dir
    tables = data_dir(scale)
    got = rows_of(QUERIES[name](spark, tables))
    want = duck_rows(duck(tables), SQL[name])
    assert got == want, diff(got, want)


def test_approx_distinct_videos_within_bounds(spark, sf001):
    est = {(r["region"], r["month"]): (r["lines"], r["est_videos"])
           for r in trending.approx_distinct_videos(spark, sf001).collect()}
    exact = {(r[0], r[1]): (r[2], r[3])
             for r in duck(sf001).execute(EXACT_FOR_APPROXIMATE["approx_distinct_videos"]).fetchall()}
    assert est.keys() == exact.keys()
    for k, (lines_exact, distinct) in exact.items():
        got_lines, got = est[k]
        assert got_lines == lines_exact
        assert abs(got - distinct) <= max(2, 0.05 * distinct)


def test_dates_are_utc_whatever_the_session_zone(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = rows_of(trending.time_to_trend(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == duck_rows(duck(sf001), SQL["time_to_trend"])


def test_popularity_factors_on_the_smallest_scale(spark):
    from tests.conftest import data_dir
    tables = data_dir("sf0.001")
    got = rows_of(trending.popularity_factors(spark, tables))
    assert got == duck_rows(duck(tables), SQL["popularity_factors"])
