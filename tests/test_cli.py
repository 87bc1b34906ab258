"""End-to-end CLI tests that follow the README walkthroughs."""

import re
import shlex
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import cli
from tallyhouse.plans.registry import all_plans
from tallyhouse.sources.event_log import recording
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.text import read_lines
from tallyhouse.storage.table import StoredTable
from tallyhouse.streaming.ingest import BufferedIngest


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    """Provide a CLI runner that expands ``@`` to a temporary directory and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda cores, settings: spark)

    def run_command(command: str) -> str:
        cli.main([arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)])
        return capsys.readouterr().out

    return run_command


def test_list_prints_one_line_per_plan_and_run_executes_plans(
    run, spark, sample_dir, tmp_path
):
    assert [line.split()[0] for line in run("list").splitlines()] == sorted(all_plans())
    assert "cnt_female" in run(f"run married_cohort {sample_dir}")
    run(f"run recent_queries {sample_dir} --output @recent")
    assert spark.read.parquet(str(tmp_path / "recent")).count() == 5


def test_word_count_term_total_and_search_commands(run, spark, tmp_path):
    (tmp_path / "story.txt").write_text(
        "Harbour lights.\nNo ships.\nThe harbour, the HARBOUR\n"
    )
    run("word-count @story.txt @counts")
    assert "|harbour|3 " in run("term-total @counts harbour @total")
    with pytest.raises(SystemExit):
        run("term-total @counts harbour @total")
    run("search @story.txt SHIP @found")
    assert read_lines(spark, str(tmp_path / "found")).collect() == [("No ships.",)]


def test_loads_export_files_and_builds_marts(run, tmp_path):
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "orders.csv").write_text(
        "header\no,c,delivered,2025-03-01 10:00:00\n"
    )
    (tmp_path / "export" / "order_items.csv").write_text(
        "header\n" + "o,1,p,s,,10.00,1.00\n" * 11
    )
    output = run(
        "shop @export cli_shop --location @shop --alias orders shop_orders --preview"
    )
    assert "|2025-03|121.00" in output

    (tmp_path / "extra.txt").write_text("header\ns1,01001,Vale,KQ\n")
    assert "|Vale " in run("peek @extra.txt sellers")
    assert re.search(r"sellers +\|1 ", run("load-file @extra.txt cli_shop sellers"))


def test_generates_copies_and_benchmarks_person_table(run, spark, tmp_path):
    run("generate persons @people --rows 5000")
    run(
        "copy @people @by_region --sort-by region date_birth --codec zstd --delta date_birth"
    )
    run("compact @by_region")
    (compacted_file,) = (
        StoredTable.open(spark, str(tmp_path / "by_region")).read().inputFiles()
    )
    birth_metadata = pq.read_metadata(compacted_file).row_group(0).column(2)
    assert (
        birth_metadata.compression == "ZSTD"
        and "DELTA_BINARY_PACKED" in birth_metadata.encodings
    )
    assert "|5000 " in run(
        "sql 'SELECT count(*) FROM persons' --table persons @by_region"
    )
    assert "|date_birth |5000" in run("inspect @people @by_region")
    assert run("benchmark @people @by_region --runs 1").count("_cohort") == 4
    with recording(spark, str(tmp_path / "events")):
        output = run(
            "cohorts @by_region --regions 80 --married --born 1990-01-01 2005-12-31"
        )
    assert "|80 " in output
    run("query-log @events @log")
    assert spark.read.parquet(str(tmp_path / "log")).count() == 2


def test_ingests_and_compacts_events(run, spark, sample_dir, tmp_path):
    (tmp_path / "landing").mkdir()
    for name in ("first", "second"):
        shutil.copy(f"{sample_dir}/event_feed.parquet", tmp_path / "landing" / name)
    run("ingest @landing --direct @small --buffered @large --max-files 1")
    run("compact @small --sort-by int_col")
    for name in ("small", "large"):
        obsolete_paths = run(f"obsolete @{name}").splitlines()
        df = StoredTable.open(spark, str(tmp_path / name)).read()
        assert df.count() == 2 * read_table(spark, sample_dir, "event_feed").count()
        (live_file,) = df.inputFiles()
        assert [Path(path).is_dir() for path in obsolete_paths] == [
            False,
            True,
            False,
            True,
        ]
        assert not any(path in live_file for path in obsolete_paths)


def test_sql_reads_buffered_rows_before_first_flush(run, spark, tmp_path):
    df = spark.range(7)
    BufferedIngest(StoredTable(spark, str(tmp_path / "large"), df.schema)).store(
        df, step=0
    )
    statement = "SELECT count(*), (SELECT count(*) FROM flushed) FROM buffered"
    output = run(f"sql '{statement}' --table buffered @large --flushed flushed @large")
    assert re.search(r"\|7 +\|0 ", output)
