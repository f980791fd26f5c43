"""History of the migrations that resized a job's state while the job was stopped.

Each migration is a numbered directory, written atomically under the job's checkpoint directory.
Migrations only add to the existing state, so an interrupted one can safely be retried.
"""

from pyspark.sql import DataFrame, SparkSession

from saltsieve.storage import files


def list_migrations(spark: SparkSession, checkpoint_dir: str) -> list[dict]:
    """Return each migration's metadata, including the ``settings`` it changed, oldest first."""
    migration_dirs = (
        f"{checkpoint_dir}/moves/{name}"
        for name in files.list_names(spark, f"{checkpoint_dir}/moves")
    )
    return [
        files.read_json(spark, f"{path}/_move.json") | {"folder": path}
        for path in migration_dirs
    ]


def record_migration(
    spark: SparkSession,
    checkpoint_dir: str,
    settings: dict,
    state_df: DataFrame | None = None,
    **metadata,
) -> None:
    """Record a migration, with an optional ``state_df`` for the job to resume from."""
    migration_dir = (
        f"{checkpoint_dir}/moves/{len(list_migrations(spark, checkpoint_dir)):06d}"
    )
    staging_path = files.make_staging_path(migration_dir)
    if state_df is not None:
        state_df.write.parquet(staging_path)
    files.write_json(
        spark, f"{staging_path}/_move.json", {"settings": settings, **metadata}
    )
    files.rename(spark, staging_path, migration_dir)


def get_settings_history(
    spark: SparkSession, checkpoint_dir: str, expected_job: str | None = None
) -> list[dict]:
    """Return the initial settings and those after each migration. Check ``expected_job`` if given."""
    run_files = files.list_names(spark, f"{checkpoint_dir}/starts")
    first_run_metadata = (
        files.read_json(spark, f"{checkpoint_dir}/starts/{name}")
        for name in run_files[:1]
    )
    history = [metadata["settings"] for metadata in first_run_metadata]
    if expected_job and [settings["job"] for settings in history] != [expected_job]:
        raise ValueError(
            f"{checkpoint_dir} does not hold the progress of a {expected_job} job"
        )
    for migration in list_migrations(spark, checkpoint_dir):
        history.append(history[-1] | migration["settings"])
    return history
