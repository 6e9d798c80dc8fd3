"""Registry of all jobs, keyed by name."""

from playshelf.plans.families.duplicates import duplicate_entry_groups
from playshelf.plans.families.lineage import family_rollup, game_family_roots
from playshelf.plans.families.related import related_games
from playshelf.plans.history.archives import (
    popularity_backfill,
    popularity_history_compaction,
)
from playshelf.plans.history.fields import games_field_addition
from playshelf.plans.history.loads import games_load_diff, load_volume_monitor
from playshelf.plans.history.refresh import dashboard_incremental_refresh
from playshelf.plans.history.upserts import games_upsert, popularity_upsert
from playshelf.plans.history.versions import (
    games_version_history,
    release_date_slips,
    scores_with_game_state,
)
from playshelf.plans.landing.audits import page_field_inventory, page_sequence_audit
from playshelf.plans.landing.inventory import landing_load_inventory
from playshelf.plans.landing.land import (
    land_api_pages,
    land_games,
    land_page_files,
    land_popularity,
)
from playshelf.plans.landing.previews import incoming_load_check, page_schema_drift
from playshelf.plans.learning.forecast import popularity_forecast
from playshelf.plans.learning.genres import genre_suggestion
from playshelf.plans.learning.missing_scores import missing_score_estimates
from playshelf.plans.learning.ratings import rating_prediction
from playshelf.plans.learning.segments import popularity_segments
from playshelf.plans.quality.coverage import popularity_coverage
from playshelf.plans.quality.dangling import broken_references_report
from playshelf.plans.quality.freshness import source_freshness
from playshelf.plans.quality.repeats import repeated_game_ids
from playshelf.plans.quality.validation import games_validation
from playshelf.plans.reports.genres import (
    genre_platform_matrix,
    genre_summary,
    top_rated_per_genre,
)
from playshelf.plans.reports.platforms import platform_bundles, platform_release_years
from playshelf.plans.reports.ratings import critic_user_gap, review_sentiment_by_rating
from playshelf.plans.reports.releases import (
    most_anticipated_games,
    release_calendar,
    type_status_rollup,
)
from playshelf.plans.reports.standings import (
    metric_correlations,
    store_leaderboards,
    store_relative_popularity,
)
from playshelf.plans.reports.trends import (
    chart_streaks,
    popularity_movers,
    popularity_trailing_average,
)
from playshelf.plans.serving.app import app_page, app_serving_run
from playshelf.plans.serving.exports import popular_pages_export, upcoming_pages_export
from playshelf.plans.serving.extract import headline_stats, serving_extract
from playshelf.plans.serving.report import hosted_report_extracts
from playshelf.plans.serving.search import title_search
from playshelf.plans.serving.views import (
    popular_games_view,
    top_rated_page,
    upcoming_releases_view,
    view_page_counts,
)
from playshelf.plans.sketches.estimates import (
    approx_heavy_games,
    approx_score_quantiles,
    approx_scored_games,
)
from playshelf.plans.warehouse.checks import model_check_failures, model_checks
from playshelf.plans.warehouse.dictionary import (
    documented_columns_audit,
    warehouse_catalog,
)
from playshelf.plans.warehouse.facets import game_facet_links, game_name_lists
from playshelf.plans.warehouse.growth import source_schema_growth
from playshelf.plans.warehouse.models import (
    games_dashboard,
    site_popularity_model,
    store_popularity_model,
    warehouse_build,
)
from playshelf.plans.warehouse.nightly import nightly_run
from playshelf.plans.warehouse.publishing import warehouse_publish
from playshelf.plans.warehouse.source_tables import (
    source_games_load,
    source_load,
    source_load_from_store,
)
from playshelf.plans.warehouse.upkeep import stored_rows, unused_folders
from playshelf.streaming.arrivals import stream_page_landing
from playshelf.streaming.bursts import stream_landing_bursts
from playshelf.streaming.current import stream_games_current, stream_popularity_peaks
from playshelf.streaming.daily import (
    stream_genre_popularity,
    stream_popularity_daily,
    stream_score_spikes,
)

# Jobs that read input tables from a data folder.
TABLE_JOBS = {
    job.__name__: job
    for job in (
        # Landing
        land_api_pages,
        land_games,
        land_popularity,
        landing_load_inventory,
        page_field_inventory,
        page_sequence_audit,
        page_schema_drift,
        incoming_load_check,
        # Warehouse
        nightly_run,
        source_load,
        source_games_load,
        source_schema_growth,
        site_popularity_model,
        store_popularity_model,
        games_dashboard,
        warehouse_build,
        warehouse_publish,
        warehouse_catalog,
        model_checks,
        model_check_failures,
        documented_columns_audit,
        game_name_lists,
        game_facet_links,
        # Serving
        serving_extract,
        headline_stats,
        popular_games_view,
        top_rated_page,
        upcoming_releases_view,
        view_page_counts,
        title_search,
        popular_pages_export,
        upcoming_pages_export,
        app_serving_run,
        hosted_report_extracts,
        # History
        games_upsert,
        popularity_upsert,
        dashboard_incremental_refresh,
        games_field_addition,
        games_load_diff,
        load_volume_monitor,
        games_version_history,
        release_date_slips,
        scores_with_game_state,
        popularity_backfill,
        popularity_history_compaction,
        # Data quality
        games_validation,
        repeated_game_ids,
        broken_references_report,
        popularity_coverage,
        source_freshness,
        # Reports
        genre_summary,
        top_rated_per_genre,
        genre_platform_matrix,
        platform_release_years,
        platform_bundles,
        type_status_rollup,
        release_calendar,
        most_anticipated_games,
        review_sentiment_by_rating,
        critic_user_gap,
        store_leaderboards,
        store_relative_popularity,
        metric_correlations,
        popularity_movers,
        popularity_trailing_average,
        chart_streaks,
        # Game families
        game_family_roots,
        family_rollup,
        duplicate_entry_groups,
        related_games,
        # Sketches
        approx_scored_games,
        approx_score_quantiles,
        approx_heavy_games,
        # Machine learning
        rating_prediction,
        genre_suggestion,
        popularity_segments,
        popularity_forecast,
        missing_score_estimates,
        # Streaming
        stream_page_landing,
        stream_landing_bursts,
        stream_games_current,
        stream_popularity_peaks,
        stream_popularity_daily,
        stream_genre_popularity,
        stream_score_spikes,
    )
}

# Jobs whose input folder has a different layout.
FOLDER_JOBS = {
    job.__name__: job
    for job in (
        land_page_files,
        source_load_from_store,
        app_page,
        stored_rows,
        unused_folders,
    )
}

JOBS = TABLE_JOBS | FOLDER_JOBS
