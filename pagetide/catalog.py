"""Registry of queries and live views. Each query takes a session and a data directory, then its own parameters."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from pagetide.maintenance import (
    changes,
    dead_letters,
    hourly_summary,
    indexes,
    repairs,
    retention,
    store,
    upserts,
)
from pagetide.models import bots, forecast, outliers, segments
from pagetide.plans.activity import content, creators, domains, rolling, sketches
from pagetide.plans.audits import feed, flags, requests, schema_drift, tables, topics
from pagetide.plans.serving import bulk, hourly, lookups, report_set, users
from pagetide.streaming import ingest, monitor, raw_events, restart_drill
from pagetide.streaming.views import creators as creator_views
from pagetide.streaming.views import domains as domain_views
from pagetide.streaming.views import hours as hour_views
from pagetide.streaming.views import replays
from pagetide.streaming.views.base import LiveView

Query = Callable[..., DataFrame]

SECTIONS: dict[str, list[Query]] = {
    "Ingest": [
        ingest.feed_to_input_topic,
        ingest.input_to_processed_topic,
        ingest.processed_to_serving_tables,
        ingest.feed_to_hourly_report,
        raw_events.input_dead_letters,
        raw_events.archive_full_events,
        raw_events.archive_page_events,
        restart_drill.resume_after_stop,
        monitor.ingest_progress_report,
    ],
    "Reports and lookups": [
        hourly.hourly_domain_counts,
        hourly.hourly_domain_response,
        hourly.hourly_bot_counts,
        hourly.hourly_bot_response,
        hourly.whole_hour_domain_counts,
        hourly.whole_hour_domain_response,
        hourly.whole_window_bot_counts,
        hourly.whole_window_bot_response,
        hourly.hourly_response_documents,
        report_set.publish_report_set,
        users.top_users,
        users.top_users_paged,
        users.users_in_range,
        users.users_in_range_paged,
        users.named_users_in_range,
        lookups.list_domains,
        lookups.pages_by_user,
        lookups.domain_page_count,
        lookups.page_by_id,
        bulk.bulk_pages_by_user,
        bulk.bulk_domain_page_counts,
        bulk.bulk_page_lookup,
        bulk.bulk_users_in_ranges,
        bulk.domain_counts_as_of,
    ],
    "Table maintenance": [
        upserts.upsert_created_pages,
        upserts.upsert_for_user,
        upserts.upsert_domain_pages,
        upserts.rebuild_tables_from_input,
        upserts.serving_dead_letters,
        repairs.compact_page_log,
        repairs.backfill_one_day,
        indexes.maintain_page_indexes,
        changes.page_change_feed,
        hourly_summary.refresh_hourly_counts,
        repairs.repair_serving_tables,
        dead_letters.replay_dead_letters,
        retention.expire_old_creations,
        store.keep_serving_store_current,
    ],
    "Live views": [
        hour_views.stream_hourly_rollup,
        hour_views.stream_hourly_report,
        hour_views.stream_closed_hours,
        replays.stream_drop_replays,
        replays.stream_drop_recent_replays,
        domain_views.stream_domain_totals,
        domain_views.stream_domain_silences,
        creator_views.stream_top_users,
        creator_views.stream_first_time_creators,
        creator_views.stream_burst_alerts,
    ],
    "Audits": [
        tables.serving_table_drift,
        tables.ambiguous_page_ids,
        tables.page_creation_history,
        tables.domain_spelling_variants,
        feed.feed_missed_offsets,
        feed.feed_connection_health,
        topics.topic_redelivery_rates,
        topics.ingest_lag_by_hour,
        topics.hourly_report_revisions,
        schema_drift.event_schema_drift,
        flags.bot_flag_conflicts,
        requests.lookup_hit_rates,
    ],
    "Activity": [
        rolling.rolling_top_users,
        rolling.rolling_bot_counts,
        domains.domain_day_totals,
        domains.hourly_domain_spikes,
        domains.top_users_per_domain,
        domains.domain_creator_overlap,
        creators.creator_retention,
        creators.creation_sessions,
        creators.user_name_history,
        creators.linked_user_accounts,
        content.namespace_profile,
        content.user_group_activity,
        content.account_age_mix,
        content.recreated_titles,
        content.redirect_final_targets,
        sketches.approx_distinct_creators,
        sketches.approx_page_size_quantiles,
        sketches.approx_heavy_creators,
    ],
    "Models": [
        bots.predict_bot_flag,
        forecast.forecast_hourly_pages,
        segments.creator_segments,
        outliers.suspicious_creation_scores,
    ],
}

QUERIES: dict[str, Query] = {
    query.__name__: query for section in SECTIONS.values() for query in section
}

LIVE_VIEWS: dict[str, type[LiveView]] = {
    view.name: view
    for view in (
        hour_views.HourlyRollup,
        hour_views.ClosedHours,
        replays.DistinctRecords,
        replays.RecentlyDistinctRecords,
        domain_views.DomainTotals,
        domain_views.DomainSilences,
        creator_views.TopUsers,
        creator_views.FirstTimeCreators,
        creator_views.BurstAlerts,
    )
}
