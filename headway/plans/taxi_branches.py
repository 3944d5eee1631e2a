"""Entry point for the taxi pipeline: runs the selected branch and resumes interrupted runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from headway.ml.for_hire import write_training_set
from headway.operators.reshape import union_all
from headway.plans import for_hire
from headway.plans.job import Job
from headway.plans.taxi import log_transform_long_tails, run_stages
from headway.plans.taxi_rules import FLEETS
from headway.scratch import new_scratch_path
from headway.session import map_concurrently
from headway.sources.store import MissingTableError, Warehouse

FOR_HIRE_BRANCH, ML_BRANCH = "fhvhv", "ml"


def run_taxi(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    branch_name: str | None = None,
    warehouse: Warehouse | None = None,
    until: str = "load",
) -> DataFrame:
    """Run the "yellow", "green", "fhvhv" or "ml" branch; any other `branch_name` runs both yellow and green.

    Other branches' outputs are unchanged, and up-to-date stages are skipped. `until` is the last stage to run for
    yellow and green. Returns the `row_count` of each `branch` and `stage`, read back from its output.
    """
    if branch_name == FOR_HIRE_BRANCH:
        published = for_hire.fhv_etl(spark, input_dir, output_dir, warehouse)
        outputs = {
            branch_name: {
                "clean": Job(spark, output_dir).stages.read(for_hire.CLEAN_STAGE),
                "load": published,
            }
        }
    elif branch_name == ML_BRANCH:
        outputs = {branch_name: _run_ml_branch(spark, output_dir)}
    else:
        fleets = [fleet for fleet in FLEETS if fleet.name == branch_name] or FLEETS
        fleet_outputs = map_concurrently(
            spark,
            lambda fleet: run_stages(
                Job(spark, output_dir, warehouse), input_dir, fleet, until
            ),
            fleets,
        )
        outputs = {
            fleet.name: stage_outputs
            for fleet, stage_outputs in zip(fleets, fleet_outputs)
        }
    return union_all(
        table.agg(lit(branch), lit(stage), count("*")).toDF(
            "branch", "stage", "row_count"
        )
        for branch, stage_outputs in outputs.items()
        for stage, table in stage_outputs.items()
    )


def _run_ml_branch(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    source_stages = {fleet.name: f"{fleet.name}_final" for fleet in FLEETS} | {
        FOR_HIRE_BRANCH: for_hire.CLEAN_STAGE
    }
    stages = Job(spark, output_dir).stages
    if missing := ", ".join(
        stage for stage in source_stages.values() if not stages.exists(stage)
    ):
        raise MissingTableError(
            f"the ml branch needs {missing} in {stages.root}; run those branches first"
        )

    def write_ml_stage(branch: str) -> DataFrame:
        job = Job(spark, output_dir)
        trips = job.read_stage(source_stages[branch])
        if branch == FOR_HIRE_BRANCH:
            return write_training_set(job, trips)
        return job.stage(f"{branch}_ml", lambda: log_transform_long_tails(trips))

    return dict(
        zip(source_stages, map_concurrently(spark, write_ml_stage, source_stages))
    )


def taxi_run_and_restart(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all taxi outputs and return their row counts, stopping yellow and green after "features" and resuming."""
    output_dir = output_dir or new_scratch_path(spark, "taxi")
    run_taxi(spark, input_dir, output_dir, until="features")
    return union_all(
        run_taxi(spark, input_dir, output_dir, branch)
        for branch in (None, FOR_HIRE_BRANCH, ML_BRANCH)
    )
