"""End-to-end CLI tests of the store lifecycle, from downloaded files to reports, using a synthetic filing."""

import pyarrow.parquet as pq
import pytest

from filingforge.cli import main
from filingforge.reports import available_reports
from filingforge.session import SQL_DEFAULTS, build_session
from tests.support.builders import (
    make_code_list,
    make_fact,
    make_facts_zip,
    make_listing,
    make_page_body,
    save_files,
    summary,
)


def equity_ratio(value):
    return make_facts_zip(
        [make_fact("A", summary("EquityToAssetRatio"), "CurrentYearInstant", value)]
    )


def test_cli_end_to_end(spark, tmp_path, capsys):
    store_dir = str(tmp_path / "store")
    landing_dir = tmp_path / "landing"
    downloads = {
        "list_replies/2025-06-27/20250630T090000/1.json": make_page_body(
            [make_listing("A")]
        ).encode(),
        "fact_archives/A/20250630T091000/tables.zip": equity_ratio("0.4"),
        "code_lists/company/20250630T092000/1.zip": make_code_list(
            1, "company", [["E1", "法人", "上場"]]
        )["content"],
        "types.csv": b"doc_type_code,doc_type_name\n120,Yearly\n",
    }
    save_files(landing_dir, downloads)

    main(["init", store_dir, str(landing_dir / "types.csv")])
    with pytest.raises(SystemExit, match="has not published"):
        main(["check", store_dir])
    main(
        [
            "plan",
            store_dir,
            "days",
            "--run-date",
            "2025-06-30",
            "--max-days",
            "8",
            "--output",
            str(tmp_path / "days"),
        ]
    )
    assert pq.read_table(tmp_path / "days").num_rows == 8

    main(
        [
            "refresh",
            store_dir,
            str(landing_dir),
            "--run-date",
            "2025-06-30",
            "--max-filings",
            "none",
        ]
    )
    assert main(["check", store_dir]) == 0
    main(
        [
            "sql",
            store_dir,
            "SELECT doc_type_name FROM mart_documents JOIN mart_companies USING (filer_code)",
        ]
    )
    assert "Yearly" in capsys.readouterr().out

    save_files(
        landing_dir, {"fact_archives/A/20250630T100000/tables.zip": equity_ratio("40")}
    )
    main(["stream", store_dir, str(landing_dir), "fact_archives"])
    main(["compact", store_dir, "raw_financial_facts"])
    main(["publish", store_dir])
    main(["report", store_dir, "ratio_violations"])
    assert "40.0000" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="equity ratios"):
        main(["check", store_dir])
    with pytest.raises(
        SystemExit,
        match="not released, since it does not pass mart_business_results.ratio",
    ):
        main(["publish", store_dir, "--block", "ratio,fanout"])


def test_session_defaults_do_not_override_existing_config(spark):
    config_key = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    spark.conf.set(config_key, "1m")
    assert build_session().conf.get(config_key) == "1m"
    spark.conf.unset(config_key)
    assert build_session().conf.get(config_key) == SQL_DEFAULTS[config_key]


def test_all_reports_have_docstrings():
    assert all(report.__doc__ for report in available_reports().values())
