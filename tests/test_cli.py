"""End-to-end CLI tests, from importing source tables to query output."""

import pytest

from tests.builders import (
    line,
    make_lines_df,
    make_loaded_line,
    order,
    to_sorted_tuples,
    write_tables,
)
from tillbook.cli import main, get_queries_by_name
from tillbook.sources.warehouse import RewritableTableError


def test_import_refresh_query_and_stream_commands(spark, tmp_path, capsys):
    landing_dir = write_tables(
        tmp_path / "landed",
        pos_transactions=[line("2026-03-02 10:00", 1), line("2026-03-03 10:00", 2)],
        pos_orders=[order(1, "2026-03-03 12:00:00")],
        terminal_map=[{"rnm": "0001", "store": "A"}],
        store_renames=[],
    )
    warehouse_dir = str(tmp_path / "warehouse")
    out_dir = str(tmp_path / "out")

    main(["import", warehouse_dir, landing_dir])
    main(["refresh", warehouse_dir, "--day", "2026-03-03"])
    main(["refresh", warehouse_dir, "--only", "daily", "--last", "2026-03-02"])
    main(["query", warehouse_dir, "weekly_store_matrix", "--out", out_dir])
    assert to_sorted_tuples(
        spark.read.parquet(f"{out_dir}/weekly_store_matrix"), "this_week"
    ) == [(101,)]

    main(
        [
            "query",
            warehouse_dir,
            "terminal_explorer",
            "--first",
            "2026-03-03",
            "--out",
            out_dir,
        ]
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{out_dir}/terminal_explorer"), "line_count"
    ) == [(1,)]
    with pytest.raises(SystemExit, match="takes no dates"):
        main(["query", warehouse_dir, "weekly_store_matrix", "--first", "2026-03-03"])

    with pytest.raises(RewritableTableError):
        main(["stream", warehouse_dir, "daily-sales", f"{out_dir}/live"])
    for _ in range(2):
        main(
            ["refresh", warehouse_dir, "--day", "2026-03-03", "--only", "transactions"]
        )
        main(["stream", warehouse_dir, "order-lines", f"{out_dir}/feed"])
        main(
            [
                "stream",
                warehouse_dir,
                "daily-sales",
                f"{out_dir}/live",
                "--feed",
                f"{out_dir}/feed",
            ]
        )
        assert (
            "|2026-03-03|    A|        card|         1|  100.0|"
            in capsys.readouterr().out
        )


def test_accepts_threshold_rota_and_excluded_stores_options(spark, tmp_path):
    landing_dir = write_tables(
        tmp_path / "landed",
        pos_transactions=[
            line("2026-03-02 10:00"),
            line("2026-03-02 10:20"),
            line("2026-03-02 10:00", store_name="B"),
        ],
        product_rules=[],
    )
    rota_path = tmp_path / "rota.csv"
    out_dir = str(tmp_path / "out")
    rota_path.write_text("Дата,A - early\n02.03.2026,Ada\n", "utf-8")

    options = [
        "--week",
        "2026-03-02",
        "--sales-gap-minutes",
        "20",
        "--rota",
        str(rota_path),
    ]
    main(["weekly-report", landing_dir, out_dir, *options])
    gaps = to_sorted_tuples(
        spark.read.parquet(f"{out_dir}/sales_gaps"), "gap_minutes", "staff"
    )
    assert gaps == [(20, "Ada (early)")]

    main(
        [
            "query",
            landing_dir,
            "coffee_no_topping",
            "--out",
            out_dir,
            "--excluded-stores",
            "A",
        ]
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{out_dir}/coffee_no_topping"), "store_name"
    ) == [("B",)]


def test_queries_have_docstrings_and_unknown_query_is_rejected(capsys):
    assert all(query.__doc__ for query in get_queries_by_name().values())
    with pytest.raises(SystemExit):
        main(["query", "anywhere", "no_such_query"])
    assert "weekly_store_matrix" in capsys.readouterr().err


def test_foreign_tables_support_change_tracking_summaries_and_deduplication(
    spark, catalog, tmp_path, capsys
):
    sale = line("2026-03-02 10:00", 7)
    foreign_table = catalog.full_name("theirs")
    make_lines_df(spark, [sale]).drop("online").write.saveAsTable(foreign_table)
    landing_dir = write_tables(
        tmp_path / "landed",
        pos_orders=[order(1, "2026-03-02 12:00:00")],
        loaded_lines=[make_loaded_line(n, n, "2026-03-03", sale) for n in (1, 2)],
        terminal_map=[{"rnm": "0001", "store": "A"}],
    )

    def run_cli(command, *options):
        main(
            [
                command,
                catalog.folder,
                *options,
                f"--source=pos_transactions=table:{foreign_table}",
            ]
        )
        return capsys.readouterr().out.replace(" ", "")

    run_cli("import", landing_dir)
    assert "defaulted={'online':False}" in run_cli("layouts", "pos_transactions")
    for command in (
        "track-changes",
        "summarise-orders",
        "arrange-lines",
        "record-versions",
        "refresh",
    ):
        run_cli(command, "--in-place")
    count_args = ("count-orders", "2026-03-01", "2026-03-31")
    assert "|A|1|1|100.0|100.0|" in run_cli(*count_args)
    assert "|0001|A|A|1|1|" in run_cli(*count_args, "--by-terminal")
    assert "|new|100.0|100.0|" in run_cli("show-versions", "1", "1")
    assert "|A|Tea|1|1.0|100.0|" in run_cli(
        "stream", "product-sales", f"{tmp_path}/live"
    )
    closing_args = ("day-closing", f"{tmp_path}/days", "--grace-hours", "0")
    assert "|A|0|0|0.0|2|14.0|true|" in run_cli("stream", *closing_args)
    assert "removed=2,written=1" in run_cli(
        "purge-doubles", "--last", "2026-03-02", "--in-place"
    )
