"""Registry of all jobs that run on a directory of source tables, keyed by job name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from showlake.analytics import airtime, estimates, genres, ratings
from showlake.graph import centrality, communities, connectivity, overlap
from showlake.incremental import batches, dimensions, fact_years, merges, purge, seasons
from showlake.models import casting, episode_values, identity, segments, summaries
from showlake.plans import (
    bronze,
    evolution,
    exports,
    fact,
    gold,
    intermediates,
    layouts,
    refresh,
    reports,
    retention,
    silver,
)
from showlake.quality import files, keys, values
from showlake.streaming import cast, episodes, landing, monitoring, shows

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        exports.land_show_files,
        bronze.bronze_shows,
        bronze.bronze_episodes,
        bronze.bronze_cast,
        bronze.bronze_layer_job,
        silver.silver_shows,
        silver.silver_episodes,
        silver.silver_cast,
        silver.episodes_by_air_year,
        fact.fact_show_data,
        silver.silver_layer_job,
        gold.episodes_per_season,
        gold.avg_runtime_per_show,
        gold.top_cast_members,
        gold.most_common_genres,
        gold.gold_layer_job,
        reports.show_totals,
        reports.season_windows,
        reports.top_runtime_show_seasons,
        refresh.full_refresh_job,
        refresh.land_and_refresh_job,
        refresh.staged_refresh_job,
        refresh.lakehouse_reopen,
        batches.incremental_refresh_job,
        landing.stream_refresh_job,
        purge.purge_unlisted_shows,
        retention.expire_table_copies,
        layouts.seasons_zorder_layout,
        exports.show_documents_export,
        evolution.cast_schema_evolution,
        evolution.top_cast_members_uid,
        evolution.cast_append_merged_schema,
        evolution.cast_overwrite_schema_modes,
        intermediates.show_keys,
        intermediates.file_keys,
        intermediates.genres_per_show,
        intermediates.show_names,
        intermediates.show_roles,
        intermediates.episode_genres,
        intermediates.runtime_per_show,
        intermediates.longest_runtime_shows,
        intermediates.fact_partition_counts,
        merges.episodes_upsert,
        merges.episodes_replace_from_landing,
        fact_years.fact_partition_refresh,
        seasons.seasons_incremental_refresh,
        dimensions.show_history,
        dimensions.person_dimension,
        files.landing_quarantine,
        files.landing_completeness,
        files.landing_contract_check,
        files.landing_schema_inference,
        values.episode_quality_gate,
        values.episode_column_profile,
        values.episode_version_conflicts,
        values.episode_numbering_gaps,
        keys.orphan_show_keys,
        keys.layer_reconciliation,
        keys.fact_fanout_by_show,
        keys.duplicate_person_candidates,
        genres.genre_pairs,
        genres.top_cast_per_genre,
        genres.cast_makeup_by_genre,
        genres.fact_genre_year_summary,
        ratings.episode_rating_rank,
        ratings.season_rating_trend,
        airtime.channel_leaderboard,
        airtime.language_year_running_totals,
        airtime.cast_screen_time,
        estimates.approx_cast_per_genre,
        estimates.approx_active_shows_rollup,
        estimates.approx_runtime_quantiles,
        estimates.approx_heavy_keys,
        connectivity.cast_components,
        connectivity.cast_separation,
        centrality.cast_pagerank,
        communities.show_communities,
        overlap.costar_pairs,
        overlap.similar_shows_by_cast,
        episode_values.episode_runtime_imputation,
        episode_values.episode_rating_model,
        summaries.genre_from_summary,
        segments.show_segments,
        casting.casting_recommendations,
        identity.person_identity_matching,
        landing.stream_bronze_ingest,
        landing.stream_file_pairing,
        episodes.stream_silver_episodes,
        episodes.stream_episodes_per_season,
        episodes.stream_episode_enrichment,
        cast.stream_top_cast_members,
        shows.stream_show_status_changes,
        monitoring.stream_ingest_windows,
    )
}
