"""Shared-folder helpers: every persisted output goes under spark.checkpoint.dir."""

from panelcast.session import run_dir, shared_dir, table_path


def test_run_folders_live_under_the_checkpoint_folder(spark):
    base = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == base.rstrip("/")
    one, two = run_dir(spark, "load"), run_dir(spark, "load")
    assert one.startswith(f"{base.rstrip('/')}/panelcast/load/") and one != two


def test_table_path_joins_folder_and_name():
    assert table_path("/data/sf1/", "daily_emissions") == "/data/sf1/daily_emissions.parquet"
    assert table_path("file:///srv/tables", "orders") == "file:///srv/tables/orders.parquet"
