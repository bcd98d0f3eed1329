from datetime import date
from decimal import Decimal

import pytest

from starloft.__main__ import STREAMS, main
from starloft.jobs import JOBS
from starloft.streaming.sales import live_daily_revenue
from tests.compare import assert_rows_equal
from tests.tables import make_sale, write_inputs, write_table


def test_list_describes_every_job_and_stream(capsys):
    main(["list"])
    entries = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in entries] == [*JOBS, *STREAMS]


def test_run_applies_parameters_and_exports_then_status_reports_success(
    spark, tmp_path, warehouse, capsys
):
    data_dir = write_inputs(
        tmp_path, sales_flat=[make_sale(1, channel="shop"), make_sale(2, channel="web")]
    )
    job_args = [
        "dashboard_headline_metrics",
        "--set",
        "channels=['shop']",
        "--set",
        "quarter=2024-02-15",
    ]
    main(
        [
            "run",
            *job_args,
            "--data",
            data_dir,
            "--warehouse",
            warehouse.root,
            "--export",
        ],
        spark,
    )
    exported_df = warehouse.extract("extracts.dashboard_headline_metrics").read_csv()
    assert_rows_equal(exported_df.select("revenue", "order_count"), [(Decimal(10), 1)])
    main(["status", "--warehouse", warehouse.root], spark)
    assert "succeeded" in capsys.readouterr().out


def test_rejects_unknown_parameter_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["run", "top_products", "--data", "anywhere", "--set", "best=3"])
    assert "it takes: warehouse_dir, top" in capsys.readouterr().err


def test_stream_processes_available_files_and_exits(spark, tmp_path, warehouse):
    data_dir = write_inputs(tmp_path, cities=[{"city_id": 1, "region": "North"}])
    write_table(
        tmp_path / "landing/sales_flat/first.parquet",
        "sales_flat",
        [make_sale(1, city_id=1)],
    )
    path_args = [
        "--landing",
        str(tmp_path / "landing"),
        "--warehouse",
        warehouse.root,
        "--data",
        data_dir,
    ]
    main(["stream", "daily_revenue", *path_args], spark)
    assert_rows_equal(
        live_daily_revenue(warehouse),
        [(date(2024, 1, 1), "North", 1, 1, Decimal(10), 0)],
    )
