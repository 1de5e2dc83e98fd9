import re
import shutil
from pathlib import Path

import pytest

from milepost.catalog import jobs
from milepost.cli import main
from milepost.plans import gold, raw_reports, silver, workload
from milepost.sources.archive import restore
from milepost.sources.tables import InputTables
from milepost.sources.warehouse import Warehouse
from tests.helpers import assert_same_table, utc, write_tables
from tests.odd_tables import RUNS


def run(command, **options):
    main(
        [
            *command.split(),
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_every_job_is_listed_with_its_description(capsys):
    run("jobs")
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == jobs().keys() and all(
        text.endswith(".") for text in descriptions.values()
    )


def test_every_job_is_documented_once():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"(?m)^\| `(\w+)` \|", guide)) == list(jobs())


def test_extract_crm_skips_committed_runs(spark, odd_dir, tmp_path):
    def list_part_files():
        return set(tmp_path.rglob("part-*.json.gz"))

    run("extract-crm", data_dir=odd_dir, landing_root=tmp_path, run=RUNS[-2])
    initial_files = list_part_files()
    run("extract-crm", data_dir=odd_dir, landing_root=tmp_path)
    assert initial_files < list_part_files() and {
        part.parent.name for part in initial_files
    } == {f"run={RUNS[-2]}"}
    assert {part.parent.name for part in list_part_files() - initial_files} == {
        f"run={RUNS[-1]}"
    }


def test_inspect_landing_matches_archive_reports(spark, odd_dir, tmp_path, capsys):
    restore(InputTables(spark, odd_dir).landing_lines(), str(tmp_path / "landing"))
    for report, job in [
        ("drift", raw_reports.raw_field_drift),
        ("columns", raw_reports.raw_schema_inference),
    ]:
        run(
            f"inspect-landing {report}",
            landing_root=tmp_path / "landing",
            output=tmp_path / report,
        )
        assert_same_table(
            spark.read.parquet(str(tmp_path / report)), job(spark, odd_dir)
        )
    for report, expected in [
        ("bad-lines", "wrong_type"),
        ("preview", "tasks_search"),
        ("schemas", "table_schema"),
    ]:
        run(f"inspect-landing {report}", landing_root=tmp_path / "landing")
        assert expected in capsys.readouterr().out


def test_maintenance_commands(spark, tmp_path, capsys):
    note = "a note far longer than a narrow column of the console could show"
    contents = {"_SUCCESS": None, "a.json.gz": f'{{"note":"{note}"}}'}
    files = [
        (f"raw/crm/deals/run={run_id}/{name}", text)
        for run_id in "12"
        for name, text in contents.items()
    ]
    deals = [{"id": "d", "run": "1"}]
    data_dir = write_tables(
        tmp_path,
        landing_lines=[(path, 0, None, text) for path, text in files],
        crm_deals=deals,
    )
    zone = restore(
        InputTables(spark, data_dir).landing_lines(), str(tmp_path / "landing")
    )
    path_options = {
        "landing_root": tmp_path / "landing",
        "archive_dir": tmp_path / "archive",
    }

    run("reveal-landing", landing_root=tmp_path / "landing")
    run("archive-landing", **path_options)
    assert capsys.readouterr().out.splitlines() == ["raw/crm/deals/run=1"]
    run("restore-run", entity="deals", run="1", **path_options)
    assert [committed.run for committed in zone.committed_runs()] == ["1", "2"]
    main(
        [
            "raw-sql",
            "SELECT note FROM raw_crm_deals",
            f"--landing-root={tmp_path / 'landing'}",
        ]
    )
    assert capsys.readouterr().out.count(note) == 2

    for command in (
        "gate-silver crm --data-dir=" + data_dir,
        "refresh-gold",
        "publish --namespace=from_the_shell",
    ):
        run(command, warehouse_dir=tmp_path / "warehouse")
    assert (
        spark.newSession()
        .sql("SELECT deal_id FROM from_the_shell.fact_deals")
        .first()
        .deal_id
        == "d"
    )


def test_superseded_excludes_current_and_uncommitted_versions(spark, tmp_path, capsys):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace_all({"silver/a": spark.range(1), "gold/b": spark.range(1)})
    old_version = warehouse.versions("silver/a")["silver/a"]
    warehouse.replace("silver/a", spark.range(2))
    with warehouse.release() as pending_release:
        pending_release.write({"gold/b": spark.range(3), "gold/c": spark.range(3)})
        run("superseded", warehouse_dir=tmp_path)
    assert capsys.readouterr().out.splitlines() == [
        f"{warehouse.location}/silver/a/{old_version}"
    ]


def test_as_of_option_is_passed_to_report(spark, sample_dir, tmp_path):
    run(
        "run list_progress",
        data_dir=sample_dir,
        as_of="2024-06-01",
        output=tmp_path / "report",
    )
    expected_df = workload.list_progress(spark, sample_dir, as_of=utc("2024-06-01"))
    assert_same_table(spark.read.parquet(str(tmp_path / "report")), expected_df)


def test_rejects_unknown_jobs_and_unsupported_options(spark, sample_dir):
    with pytest.raises(SystemExit, match="no job 'nothing'"):
        run("run nothing", data_dir=sample_dir)
    with pytest.raises(SystemExit, match="does not take --as-of"):
        run("run silver_pm_users", data_dir=sample_dir, as_of="now")
