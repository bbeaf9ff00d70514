import inspect

import pytest

from ovenlog.cli import QUERY_PARAMETERS, main
from ovenlog.jobs.history import import_history
from ovenlog.plans import dashboard
from ovenlog.plans.catalog import discover_plans
from ovenlog.schemas import PRODUCTION
from ovenlog.sources.csv_export import read_export
from tests.support import (
    PRODUCTION_HEADER,
    to_csv_lines,
    day,
    make_production_history,
    add_row_ids,
    create_production_df,
    collect_sorted_tuples,
    write_dataset,
)


@pytest.fixture
def run(plant, tmp_path, caplog):
    """Return a CLI runner for a warehouse seeded with five days at a constant defect rate."""
    caplog.set_level("INFO", "ovenlog")

    def run_command(command, *options):
        folder_args = ["--warehouse", plant.table_dir]
        if command in ("ingest", "correct", "capture", "daily"):
            folder_args += ["--drop", plant.drop_dir, "--archive", plant.archive_dir]
        main([command, *map(str, [*folder_args, *options])])

    run_command(
        "import",
        write_dataset(
            tmp_path / "old",
            production_metrics=add_row_ids(make_production_history("SKU_Rye", [2] * 5)),
        ),
    )
    return run_command


def write_daily_production_file(plant, rate):
    plant.drop(
        "production.csv",
        [
            PRODUCTION_HEADER,
            *to_csv_lines(make_production_history("SKU_Rye", [rate], start=5)),
        ],
    )


def test_pipeline_stages_run_individually(spark, plant, run, tmp_path):
    for command, rate in (("ingest", 3), ("correct", 30)):
        write_daily_production_file(plant, rate)
        run(command)
    outbox = plant.warehouse.outbox
    run("monitor")
    assert outbox.alerts.read().isEmpty()
    run("monitor", "--sigmas", 2, "--min-points", 6)
    run("report")
    run("backfill")
    run("export", tmp_path / "export")

    assert len(plant.archived()) == 2
    assert collect_sorted_tuples(outbox.alerts.read(), "alert_date", "defect_rate") == [
        (day(5), 30.0)
    ]
    assert collect_sorted_tuples(
        outbox.reports.read(), "report_date", "yield_label"
    ) == [(day(5), "70.0%")]
    assert outbox.report_history.read().count() == 6
    assert read_export(spark, PRODUCTION, str(tmp_path / "export")).count() == 6


def test_daily_run_is_visible_in_dashboard_plans_and_sql(
    spark, plant, run, tmp_path, capsys, caplog
):
    write_daily_production_file(plant, 3)
    run("daily")
    assert (
        "Committed batch 2: 1 lines read, 1 inserted, 0 duplicate, 0 rejected."
        in caplog.messages
    )

    run(
        "dashboard",
        "--period",
        "2025-10-07,2025-10-08",
        "--skus",
        "SKU_Rye",
        "--output",
        tmp_path / "views",
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "views")), "view_name", "qty_defective"
    ) == [
        ("cumulative", 130),
        ("day", 30),
        ("period", 40),
    ]
    main(
        [
            "query",
            "selected_day_yield",
            str(plant.table_dir),
            "--day",
            str(day(5)),
            "--skus",
            "SKU_Rye",
        ]
    )
    assert "97.0%" in capsys.readouterr().out
    plant.warehouse.create_views()
    assert collect_sorted_tuples(
        spark.sql(
            "SELECT sku, rows_read FROM production_metrics JOIN ledger USING (file_id)"
        )
    ) == [("SKU_Rye", 1)]


def test_ingest_accepts_day_first_date_pattern(plant, run):
    plant.drop("production.csv", [PRODUCTION_HEADER, "11/10/2025,SKU_Rye,Bread,1,0"])
    run("ingest", "--date-patterns", "d/M/yyyy")
    assert collect_sorted_tuples(
        plant.warehouse.production.read(after_batch=1), "production_date"
    ) == [(day(5),)]


def test_pending_files_can_be_audited_before_ingestion(spark, plant, run, tmp_path):
    for name in ("production.csv", "production copy.csv"):
        plant.drop(
            name,
            [
                PRODUCTION_HEADER,
                *to_csv_lines(make_production_history("SKU_Rye", [9, 9], start=4)),
            ],
        )
        run("capture")
    main(
        [
            "query",
            "ingest_ledger",
            str(plant.table_dir),
            "--output",
            str(tmp_path / "ledger"),
        ]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "ledger")), "rows_inserted", "rows_duplicate"
    ) == [(0, 2), (1, 1)]
    assert len(plant.waiting()) == 2


def test_repaired_lines_can_be_reingested(plant, run, tmp_path):
    # Synthetic lines; only the first has a recoverable date.
    plant.drop(
        "production.csv",
        [
            PRODUCTION_HEADER,
            "11th Oct 2025,SKU_Rye,Bread,7,0",
            "same day,SKU_Rye,Bread,8,0",
        ],
    )
    run("ingest")
    run("repair", tmp_path / "repaired")
    for file in tmp_path.glob("repaired/*/*.csv"):
        file.rename(plant.drop_dir / file.name)
    run("ingest", "--settle", 0)
    assert collect_sorted_tuples(
        plant.warehouse.production.read(after_batch=1),
        "production_date",
        "qty_produced",
    ) == [(day(5), 7)]


def test_quarantined_line_is_reloaded_compacted_and_withdrawn(plant, run):
    plant.drop("production.csv", [PRODUCTION_HEADER, "11th Oct 2025,SKU_Rye,Bread,7,0"])
    for command in ("ingest", "reload", "compact"):
        run(command)
    assert (
        collect_sorted_tuples(plant.warehouse.production.read(), "batch_no")
        == [(1,)] * 6
    )
    run("withdraw", plant.warehouse.ledger.read().first().file_id)
    assert collect_sorted_tuples(plant.warehouse.production.read(), "id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_load_commands_skip_files_within_settling_time(plant, run):
    (plant.drop_dir / "production.csv").write_text(
        f"{PRODUCTION_HEADER}\n2025-10-11,SKU_Rye,Bread,12"
    )
    for command in ("ingest", "correct", "daily"):
        run(command, "--settle", 3600)
    assert plant.waiting() == ["production.csv"]
    assert plant.warehouse.ledger.read().isEmpty()


def test_dashboard_defaults_to_all_skus_and_latest_day_and_week(spark, plant):
    rows = make_production_history("SKU_Rye", [1] * 12) + make_production_history(
        "SKU_Tart", [2] * 11, category="Cake"
    )
    import_history(plant.warehouse, {PRODUCTION: create_production_df(spark, rows)})
    folder = str(plant.table_dir)
    plans = {
        name: plan
        for name, plan in discover_plans().items()
        if plan.__module__ == dashboard.__name__
    }
    row_counts = {
        name: len(plan(spark, folder).collect()) for name, plan in plans.items()
    }
    assert all(row_counts.values())
    assert [
        row_counts[f"filter_{name}"] for name in ("skus", "day", "period", "as_of")
    ] == [23, 1, 15, 23]
    assert dashboard.filter_day(spark, folder, skus=["SKU_Tart"]).isEmpty()

    filters = {"day": day(1), "skus": ["SKU_Tart"]}
    assert collect_sorted_tuples(
        dashboard.defective_units_ranking(spark, folder, **filters)
    ) == [("SKU_Tart", 40, 1)]
    assert (
        collect_sorted_tuples(
            dashboard.defect_rate_ranking(spark, folder, **filters), "defect_rate"
        )
        == [(2.0,)] * 3
    )
    ranking = dashboard.volume_ranking(
        spark, folder, period=(day(0), day(2)), **filters
    )
    assert collect_sorted_tuples(ranking, "view_name", "qty_produced") == [
        ("cumulative", 2000),
        ("day", 1000),
        ("period", 3000),
    ]


def test_plans_command_lists_every_plan_with_description(capsys):
    main(["plans"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_plans())
    main(["plans", "spc_breach_check"])
    assert capsys.readouterr().out.startswith(
        descriptions["spc_breach_check"] + "\n\nOne row per SKU."
    )


def test_query_exposes_plan_parameters_and_rejects_other_options(spark):
    parameters = {
        name
        for plan in discover_plans().values()
        for name in list(inspect.signature(plan).parameters)[2:]
    }
    assert parameters == set(QUERY_PARAMETERS)
    with pytest.raises(SystemExit, match="takes no --weeks"):
        main(["query", "spc_breach_check", "anywhere", "--weeks", "3"])


def test_nonexistent_warehouse_exits_with_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="Nothing has been loaded"):
        main(["monitor", "--warehouse", str(tmp_path / "warehuose")])
