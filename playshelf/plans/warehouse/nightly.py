"""The nightly pipeline, from raw API pages to the published dashboard."""

import logging

from pyspark.sql import DataFrame, SparkSession

from playshelf.plans.landing.land import land_new_loads
from playshelf.plans.warehouse.checks import write_check_results
from playshelf.plans.warehouse.dictionary import default_database, register_warehouse
from playshelf.plans.warehouse.growth import load_landed_sources
from playshelf.plans.warehouse.models import DASHBOARD_MODEL, build_models
from playshelf.sources.inputs import read_table
from playshelf.sources.scratch import output_folder

log = logging.getLogger(__name__)


def nightly_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Land API pages, refresh source tables, build and check the models, and return the dashboard.

    A failed stage raises and aborts the run. Rerunning is safe: completed loads are skipped, and
    every other write overwrites its previous output. Failed data quality checks are reported but
    do not filter out rows. Tables are registered in `database` (default `playshelf`); a trial run
    without `output_dir` registers them only if `database` is given.
    """
    root = output_folder(spark, output_dir)
    log.info("landing new loads in %s", root)
    land_new_loads(read_table(spark, data_dir, "api_pages"), root)
    log.info("replacing the source tables")
    sources = load_landed_sources(spark, data_dir, root)
    log.info("building and checking the models")
    models = build_models(sources, root)
    for check in write_check_results(models, root).where("NOT passed").collect():
        log.warning(
            "%(model)s.%(column_name)s: %(failures)d failures of %(check_name)s",
            check.asDict(),
        )
    if database or output_dir:
        register_warehouse(spark, root, database or default_database(output_dir))
    return models[DASHBOARD_MODEL]
