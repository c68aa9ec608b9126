"""Compare every plan that can be expressed in SQL against its reference query run in DuckDB."""

import pytest

from millrace.plans import (
    caching,
    caching_sql,
    enrichment,
    enrichment_sql,
    ingestion,
    ingestion_sql,
    monitoring,
    monitoring_sql,
    replication,
    replication_sql,
    reporting,
    reporting_sql,
    tables,
    tables_sql,
)
from tests.support import assert_same_rows, run_sql

SQL_BY_PLAN = {
    ingestion.enrich_json_cached: ingestion_sql.ENRICHED_LINES_WITH_LATER_FIELDS,
    ingestion.enrich_json_uncached: ingestion_sql.ENRICHED_LINES,
    ingestion.enrich_into_format: ingestion_sql.ENRICHED_LINES_PER_FORMAT,
    ingestion.enrich_then_replicate: ingestion_sql.LATEST_ENRICHED_LINE_PER_ID,
    ingestion.json_stream_ingest: ingestion_sql.TYPED_LINES,
    ingestion.json_quarantine: ingestion_sql.BAD_LINES,
    ingestion.json_schema_tracking: ingestion_sql.INFERRED_FIELD_TYPES,
    ingestion.json_promote_rescued: ingestion_sql.LINES_WITH_LATER_FIELDS,
    ingestion.json_quarantine_recover: ingestion_sql.OBJECTS_WITH_A_BAD_VALUE,
    ingestion.json_schema_drift: ingestion_sql.FIELD_TYPES_PER_PRODUCER,
    ingestion.landing_file_audit: ingestion_sql.FILE_AUDIT_RESULTS,
    enrichment.enrich_batch: enrichment_sql.RECORDS_WITH_ENTITIES,
    enrichment.enrich_stream: enrichment_sql.RECORDS_WITH_SEGMENTS,
    enrichment.enrich_events_customers: enrichment_sql.EVENTS_WITH_CUSTOMERS,
    enrichment.enrich_multi_dimension: enrichment_sql.RECORDS_WITH_ENTITIES_AND_FEEDS,
    enrichment.enrich_one_match: enrichment_sql.RECORDS_WITH_LATEST_ENTITY,
    enrichment.enrich_normalized_keys: enrichment_sql.RECORDS_MATCHED_ON_NORMALIZED_KEY,
    enrichment.enrich_as_of_event_time: enrichment_sql.RECORDS_AT_EVENT_TIME,
    enrichment.enrich_repair_unmatched: enrichment_sql.RECORDS_AFTER_REPAIR,
    enrichment.enrich_root_parent: enrichment_sql.RECORDS_WITH_ROOT_OWNER,
    enrichment.join_fan_out_profile: enrichment_sql.JOIN_ROWS_PER_ID,
    enrichment.enrich_resume_after_stop: enrichment_sql.RECORDS_OF_TWO_RUNS,
    enrichment.enrich_replay_after_failure: enrichment_sql.RECORDS_IN_HOURLY_BATCHES,
    enrichment.stream_dedup_enrich: enrichment_sql.DEDUPLICATED_RECORDS_WITH_ENTITIES,
    enrichment.enriched_documents_sync: enrichment_sql.LATEST_RECORDS_WITH_CURRENT_ENTITY,
    enrichment.stream_wait_for_dimension: enrichment_sql.UNMATCHED_RECORDS_AFTER_BUFFERING,
    caching.enrich_pinned_snapshot: caching_sql.RECORDS_FROM_FIRST_LOAD,
    caching.enrich_fresh_each_batch: caching_sql.RECORDS_FROM_FRESH_LOADS,
    caching.enrich_ttl_refresh: caching_sql.RECORDS_FROM_HOURLY_LOADS,
    caching.enrich_refresh_on_change: caching_sql.RECORDS_FROM_LOADS_ON_CHANGE,
    caching.enrich_cache_fallback: caching_sql.RECORDS_WITH_FALLBACK,
    caching.enrich_adaptive_lifetime: caching_sql.RECORDS_FROM_ADAPTIVE_LOADS,
    caching.cache_staleness_audit: caching_sql.STALE_RECORDS_PER_BATCH,
    caching.enrich_repair_stale: caching_sql.RECORDS_AFTER_STALE_REPAIR,
    replication.replicate_table: replication_sql.REPLICATED_DOCUMENTS,
    replication.replicate_restart_after_failure: replication_sql.DOCUMENTS_BY_WRITING_RUN,
    replication.keyed_upsert: replication_sql.DOCUMENTS_WITH_UPSERT_OUTCOME,
    replication.upsert_newest_wins: replication_sql.LATEST_DOCUMENTS,
    replication.replicate_with_deletes: replication_sql.UNDELETED_DOCUMENTS,
    replication.replicate_changed_only: replication_sql.ROWS_THAT_CHANGE_A_DOCUMENT,
    replication.replicate_snapshot_then_tail: replication_sql.DOCUMENTS_BY_PHASE,
    replication.replicate_two_sinks: replication_sql.ARCHIVE_AND_COLLECTION,
    replication.replicate_key_validation: replication_sql.ID_VALIDATION_RESULTS,
    replication.replica_reconcile: replication_sql.MISMATCHED_DOCUMENTS,
    replication.replica_repair: replication_sql.REPAIRED_DOCUMENTS,
    replication.replica_backlog: replication_sql.PENDING_COMMITS_PER_ID,
    replication.replica_hot_partitions: replication_sql.TOP_IDS_BY_WRITES,
    tables.dimension_table_write: tables_sql.FLATTENED_ENTITIES,
    tables.output_compaction: tables_sql.RECORDS_WITH_EVENT_DATE,
    tables.dimension_apply_changes: tables_sql.CURRENT_ENTITIES,
    tables.dimension_history: tables_sql.ENTITY_VERSIONS,
    tables.dimension_snapshot_diff: tables_sql.ENTITIES_CHANGED_SINCE_CUTOVER,
    monitoring.enrich_match_rate: monitoring_sql.HOURLY_MATCH_RATES,
    monitoring.stream_segment_windows: monitoring_sql.SEGMENT_TOTALS_PER_WINDOW,
    monitoring.stream_running_totals: monitoring_sql.TOTALS_PER_ID,
    monitoring.stream_lateness: monitoring_sql.LATENESS_BANDS_PER_PRODUCER,
    monitoring.stream_producer_gaps: monitoring_sql.PRODUCER_INACTIVITY_GAPS,
    reporting.latency_summary: reporting_sql.BATCH_TIMES_PER_RUN,
    reporting.throughput_summary: reporting_sql.HOURLY_THROUGHPUT,
    reporting.trigger_overruns: reporting_sql.OVERRUNS_PER_RUN,
    reporting.run_comparison: reporting_sql.SPEED_BY_CACHE_MODE,
    reporting.resource_comparison: reporting_sql.RESOURCES_BY_CACHE_MODE,
    reporting.cost_comparison: reporting_sql.COSTS_BY_CACHE_MODE,
    reporting.cache_hit_summary: reporting_sql.CACHE_HITS_PER_RUN,
    reporting.cache_refresh_pattern: reporting_sql.CACHE_LOADS,
    reporting.cache_lifetime_tradeoff: reporting_sql.LOADS_AND_STALE_BATCHES_PER_TTL,
    reporting.memory_pressure_spells: reporting_sql.MEMORY_PRESSURE_PERIODS,
    reporting.failure_recovery: reporting_sql.FAILED_BATCHES,
}

parametrize_plans = pytest.mark.parametrize(
    "plan", SQL_BY_PLAN, ids=lambda plan: plan.__name__
)


@parametrize_plans
def test_plan_matches_sql_on_sample_data(spark, small_dir, plan):
    assert_same_rows(plan(spark, small_dir), run_sql(small_dir, SQL_BY_PLAN[plan]))


@parametrize_plans
@pytest.mark.usefixtures("as_if_large", "far_time_zone")
def test_plan_matches_sql_on_edge_cases_and_skewed_data(spark, odd_dir, plan):
    expected = run_sql(odd_dir, SQL_BY_PLAN[plan])
    assert expected.num_rows > 0
    assert_same_rows(plan(spark, odd_dir), expected)
