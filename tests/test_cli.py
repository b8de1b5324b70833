from rateflow.catalog import discover_queries
from rateflow.cli import main
from tests.builders import (
    write_landing_file,
    make_payload,
    requests,
    collect_sorted_rows,
)


def test_stages_run_individually_and_register_layer_tables(spark, lake, capsys):
    write_landing_file(lake.landing, "selic.json", make_payload(("02/01/2030", "0.05")))
    write_landing_file(lake.landing, "ipca.json", make_payload(("01/01/2030", "0.50")))
    for command in (
        ["verify"],
        ["bronze"],
        ["silver", "--strict"],
        ["compact"],
        ["gold"],
    ):
        assert main([*command, lake.root, "--namespace", "rates"]) == 0
    assert collect_sorted_rows(spark.table("rates.gold"), "real_rate") == [(-0.4478,)]
    counts_by_file_df = spark.sql(
        "SELECT source_file, count(*) FROM rates.bronze GROUP BY source_file"
    )
    assert collect_sorted_rows(counts_by_file_df) == [
        ("ipca.json", 1),
        ("selic.json", 1),
    ]
    main(["show", lake.root, "gold"])
    assert "-0.4478" in capsys.readouterr().out


def test_failed_quality_gate_returns_exit_code_one(lake):
    assert [
        main([command, lake.root]) for command in ("verify", "run", "silver", "gold")
    ] == [1, 1, 1, 1]


def test_market_released_from_quarantine_is_accepted_in_later_runs(lake):
    write_landing_file(lake.landing, "1/ipca.json", make_payload(("01/01/2020", "0.1")))
    write_landing_file(lake.landing, "2/ipca.json", make_payload(("01/01/2020", "0.2")))
    # Intentionally malformed payload.
    write_landing_file(lake.landing, "2/selic.json", "<html>")
    assert main(["run", lake.root]) == 0
    assert collect_sorted_rows(lake.gold.read(), "inflation_rate") == [(0.1,)]
    assert [main([command, lake.root]) for command in ("release", "run")] == [0, 0]
    write_landing_file(
        lake.landing, "2/ipca_february.json", make_payload(("01/02/2020", "0.3"))
    )
    assert main(["run", lake.root, "--strict"]) == 0
    assert collect_sorted_rows(lake.gold.read(), "inflation_rate") == [
        (0.1,),
        (0.2,),
        (0.3,),
    ]


def test_repair_loads_rows_with_alternate_date_and_number_formats(lake):
    write_landing_file(lake.landing, "ipca.json", make_payload(("2020-01-01", "0,1")))
    assert [main([command, lake.root]) for command in ("run", "repair")] == [1, 0]
    assert collect_sorted_rows(lake.gold.read(), "inflation_rate") == [(0.1,)]


def test_queries_read_from_lakehouse_root(spark, lake):
    write_landing_file(lake.landing, "1/ipca.json", make_payload(("01/01/2020", "0.1")))
    main(["run", lake.root])
    write_landing_file(
        lake.landing,
        "1/ipca.json",
        make_payload(("01/01/2020", "0.2"), ("01/02/2020", "0.3")),
    )
    queries = discover_queries()
    assert collect_sorted_rows(queries["row_count"](spark, lake.root)) == [(1, 1)]
    assert collect_sorted_rows(
        queries["hidden_overwrites"](spark, lake.root), "new_dates", "revised_dates"
    ) == [(1, 1)]


def test_replay_and_backfill_read_specified_directories(lake, tmp_path, capsys):
    landing_dir = str(tmp_path / "drop")
    backfill_dir = str(tmp_path / "revised")
    write_landing_file(landing_dir, "ipca.json", make_payload(("01/01/2020", "0.9")))
    write_landing_file(
        backfill_dir,
        "ipca.json",
        make_payload(("01/01/2020", "0.2"), ("01/01/2021", "5")),
    )
    main(["inventory", lake.root, "--landing", landing_dir])
    assert "ipca.json" in capsys.readouterr().out
    assert main(["replay", lake.root, "--landing", landing_dir]) == 0
    assert (
        main(
            [
                "backfill",
                lake.root,
                backfill_dir,
                "--name",
                "fix",
                "--start",
                "2020-01-01",
                "--end",
                "2020-12-31",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(lake.gold.read(), "month", "inflation_rate") == [
        ("2020-01", 0.2)
    ]


def test_streaming_job_and_extract_read_persisted_layers(spark, lake, tmp_path):
    write_landing_file(
        lake.landing,
        "1/ipca.json",
        make_payload(("01/01/2020", "0.5"), ("01/02/2020", "n/a")),
    )
    requests((7, 1, "ipca", "2020-01-01", "2020-12-31")).write.parquet(
        str(tmp_path / "requests")
    )
    assert main(["run", lake.root]) == 0
    assert main(["follow", lake.root, "ingest-health", "--namespace", "monitors"]) == 0
    assert collect_sorted_rows(
        spark.table("monitors.ingest_health"), "row_count", "null_rates"
    ) == [(2, 1)]
    assert (
        main(
            [
                "extract",
                lake.root,
                str(tmp_path / "requests"),
                str(tmp_path / "extracts"),
            ]
        )
        == 0
    )
    assert (tmp_path / "extracts" / "7.json").read_text() == make_payload(
        ("01/01/2020", "0.5000")
    )


def test_lists_queries_and_writes_query_output(spark, small_data, tmp_path, capsys):
    main(["queries"])
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == sorted(discover_queries())
    assert (
        main(["query", "row_count", small_data, "--output", str(tmp_path / "counts")])
        == 0
    )
    output_df = spark.read.parquet(str(tmp_path / "counts"))
    assert collect_sorted_rows(output_df) == collect_sorted_rows(
        discover_queries()["row_count"](spark, small_data)
    )
