"""Job registry, with equivalent SQL queries for the jobs that can be expressed in SQL."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from springshed.plans.allocations import averages, totals
from springshed.plans.audit import diagnostics, moves, paths, searches
from springshed.plans.coordinates import conversion, cross_checks, station_quality
from springshed.plans.fieldwork import depth_model, planning, use_model
from springshed.plans.integrity import checks
from springshed.plans.land import coverage, migration, outlines
from springshed.plans.layers import (
    all_layers,
    archive,
    changes,
    comparison,
    directory,
    erp_sites,
    export,
    guarded,
    layouts,
    legacy_layers,
    maintenance,
    reg_stations,
    snapshot,
    well_inventory,
    well_permits,
)
from springshed.plans.lineage import catalog, edits, reports
from springshed.plans.permits import compliance, families, register
from springshed.plans.spatial import basins, extracts, grids
from springshed.streaming import allocations, completions, points, project_stations

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        all_layers.all_layers_refresh,
        all_layers.layer_width_forecast,
        erp_sites.erp_sites_refresh,
        erp_sites.erp_site_subsets_refresh,
        layouts.well_lookup_layout,
        layouts.spatial_grid_layout,
        legacy_layers.legacy_layers_refresh,
        maintenance.salvage_bulk_update,
        maintenance.permit_points_merge,
        maintenance.failed_refresh_recovery,
        reg_stations.reg_stations_refresh,
        snapshot.source_snapshot_extract,
        snapshot.source_read_ranges,
        snapshot.well_permits_from_snapshot,
        well_inventory.well_inventory_refresh,
        well_inventory.well_inventory_conform,
        well_permits.well_permits_refresh,
        comparison.refresh_point_losses,
        guarded.guarded_layer_publish,
        archive.layer_release_history,
        directory.well_tag_directory,
        export.map_layers_export,
        diagnostics.well_permit_diagnostics,
        diagnostics.diagnostic_shape_views,
        diagnostics.diagnostic_attribute_export,
        diagnostics.diagnostic_move_endpoints,
        diagnostics.movement_lines_layer,
        searches.diagnostic_lookup_layout,
        moves.diagnostic_summary,
        moves.largest_moves_per_county,
        moves.move_direction_profile,
        moves.moves_across_boundaries,
        moves.best_available_permit_point,
        paths.geodesic_move_lines,
        paths.move_basin_crossings,
        conversion.locate_records,
        conversion.unlocatable_records,
        conversion.legacy_dropped_rows,
        conversion.dms_to_degrees,
        cross_checks.county_mismatches,
        cross_checks.stacked_points,
        cross_checks.duplicate_station_clusters,
        cross_checks.township_outliers,
        cross_checks.inventory_station_reconcile,
        cross_checks.nearest_inventory_records,
        station_quality.lost_station_coordinates,
        station_quality.station_coordinate_status,
        station_quality.station_format_salvage,
        station_quality.coordinate_fault_repair,
        station_quality.station_moves,
        station_quality.approx_move_quantiles,
        basins.basin_sites,
        basins.basin_permit_summary,
        basins.basin_edge_sites,
        basins.basin_allocation_totals,
        grids.polygon_grid_cover,
        grids.polygon_quadtree_cover,
        extracts.county_polygon_extracts,
        extracts.county_line_extracts,
        grids.station_hotspot_regions,
        migration.domain_violations,
        migration.subtype_violations,
        migration.land_projects_migration,
        migration.land_wma_assignment,
        outlines.land_project_measures,
        outlines.land_shape_defects,
        outlines.stations_in_land_projects,
        outlines.land_project_overlaps,
        outlines.land_basin_overlay,
        coverage.land_footprints,
        coverage.land_overlap_ground,
        coverage.land_latest_ground,
        coverage.land_outside_management,
        catalog.lineage_catalog_load,
        catalog.lineage_catalog_reports,
        reports.lineage_mapping,
        reports.lineage_no_target,
        reports.lineage_no_source,
        reports.lineage_end_to_end,
        reports.lineage_table_coverage,
        reports.lineage_impact,
        checks.key_violations,
        checks.orphan_references,
        checks.undecodable_codes,
        checks.approx_heavy_keys,
        averages.station_allocation_averages,
        totals.water_use_rollup,
        totals.over_allocated_projects,
        totals.approx_station_counts,
        compliance.completion_report_findings,
        compliance.compliance_backlog,
        compliance.contractor_scorecard,
        families.permit_relations,
        families.permit_families,
        families.water_use_permit_hops,
        register.permit_number_pieces,
        register.permit_date_defects,
        register.active_permits_by_month,
        register.erp_fanout_forecast,
        depth_model.well_depth_model,
        planning.field_check_sample,
        planning.inspection_zones,
        use_model.well_use_model,
        allocations.stream_site_allocation_totals,
        completions.stream_latest_completion,
        completions.stream_monthly_completions,
        points.stream_well_inventory_layer,
        points.stream_coordinate_quality,
        points.stream_basin_alerts,
        project_stations.stream_project_station,
    )
}

# Jobs that operate on already published data, so they take a target instead of a source.
TARGET_JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        archive.archive_layer,
        changes.snapshot_changes,
        edits.apply_catalog_edits,
    )
}

_SHARED_SQL = Path(__file__).parent / "plans" / "records.sql"


def equivalent_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query on source tables, if any, without generated ids."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return build_records_query(path.read_text()) if path.exists() else None


def build_records_query(query: str) -> str:
    """Wrap a query with the shared CTEs in ``records.sql`` so it runs on the source tables."""
    return f"WITH RECURSIVE\n{_SHARED_SQL.read_text()}SELECT * FROM (\n{query})"
