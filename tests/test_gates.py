import pytest

from rateflow.operators.observations import parse_observations
from rateflow.plans.medallion import verify_landing
from rateflow.quality import gates
from rateflow.quality.gates import GateError
from rateflow.quality.landing import require_series_presence
from rateflow.quality.layers import layer_gate_report, require_layer_gates
from rateflow.schemas import SILVER_KEY
from tests.builders import (
    bronze,
    write_landing_file,
    markets,
    monthly,
    make_payload,
    collect_sorted_rows,
    silver,
    uploads,
)

SINGLE_RECORD_PAYLOAD = make_payload(("01/01/2020", "0.5"))


def test_payload_gate_reports_rejected_files():
    valid_upload = (1, "good.json", "2025-01-01", SINGLE_RECORD_PAYLOAD)
    gates.require_payloads(uploads(valid_upload))
    with pytest.raises(
        GateError, match="1 landed files .*file_path=bad.json, status=empty"
    ):
        gates.require_payloads(
            uploads(valid_upload, (1, "bad.json", "2025-01-01", "[]"))
        )


def test_violations_are_truncated_only_in_error_message():
    with pytest.raises(GateError, match=r"\.\.\.$") as exc_info:
        gates.require_payloads(
            uploads(*[(market, "a.json", "2025-01-01", "") for market in range(50)])
        )
    assert exc_info.value.count == exc_info.value.violations.count() == 50


def test_not_null_gate_checks_only_specified_columns():
    parsed_df = parse_observations(
        bronze((1, "01/01/2020", None, "2020-02-01", "a.json"))
    )
    gates.require_keys_not_null(parsed_df)
    with pytest.raises(GateError, match="1 rows have a null obs_date or rate"):
        gates.require_keys_not_null(parsed_df, ["obs_date", "rate"])


def test_unique_key_gate_ignores_null_keys():
    rows = [*monthly(1, "ipca", [1, 2]), *[(1, "ipca.json", None, 1)] * 2]
    gates.require_unique_keys(silver(*rows), SILVER_KEY)
    with pytest.raises(GateError, match="1 merge keys are repeated"):
        gates.require_unique_keys(silver(*rows, rows[0]), SILVER_KEY)


def test_presence_gates_report_missing_series():
    silver_df = silver(*monthly(1, "ipca", [1]))
    markets_df = markets((1,))
    gates.require_series_present(silver_df, markets_df, ["ipca"])
    with pytest.raises(GateError, match="market_id=1, series=selic$"):
        gates.require_series_present(silver_df, markets_df)
    with pytest.raises(
        GateError, match="series=selic, is_landed=True, is_stored=False"
    ):
        require_series_presence(
            markets_df, uploads((1, "selic/ipca.json", "2025-01-01", "")), silver_df
        )


def test_each_layer_gate_reports_its_failure_count():
    bronze_df = bronze(
        *[
            (market, day, "1", "2020-02-01", "a")
            for market, day in [(2, ""), (3, "01/01/2020")]
        ]
    )
    report_df = layer_gate_report(markets((0,), (1,)), bronze_df, silver())
    assert [
        gate for _, gate in collect_sorted_rows(report_df, "market_id", "failed_gate")
    ] == [
        "bronze_empty",
        "bronze_empty",
        "null_key",
        "silver_empty",
    ]
    for gate, count in {"bronze_empty": 2, "null_key": 1, "silver_empty": 1}.items():
        with pytest.raises(GateError, match=f"{count} markets fail {gate}"):
            require_layer_gates(report_df, (gate,))


def test_verify_landing_requires_both_series_and_rejects_zero_byte_files(lake):
    write_landing_file(lake.landing, "ipca.json", SINGLE_RECORD_PAYLOAD)
    with pytest.raises(GateError, match="series=selic"):
        verify_landing(lake)
    write_landing_file(lake.landing, "selic.json", "")
    with pytest.raises(GateError, match="file_path=selic.json, status=blank"):
        verify_landing(lake)
    write_landing_file(lake.landing, "selic.json", SINGLE_RECORD_PAYLOAD)
    verify_landing(lake)
