"""End-to-end CLI tests that run jobs in sequence against shared tables."""

import json
import shutil

import pytest

from acervo import cli
from acervo.schemas import POINT_UPSERTS
from acervo.storage.table import Table
from tests import awkward
from tests.support import collect_sorted_rows


@pytest.fixture
def run(spark, datasets, tmp_path, capsys):
    """Return a CLI runner that expands @ to a temp directory and % to the input table directory."""

    def run_command(command_line: str):
        argv = [
            arg.replace("@", f"{tmp_path}/").replace("%", f"{datasets['awkward']}/")
            for arg in command_line.split()
        ]
        cli.main(argv, spark)
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith("{") else stdout

    return run_command


def test_help_centre_flow(run, tmp_path):
    web_args = "--recorded-web %fetch_replies.parquet --bronze @bronze"
    table_args = (
        "--silver @silver --ledger @ledger --warehouse @warehouse --stand-in-models"
    )
    assert (
        run(f"crawl --index-pages %index_pages.parquet {web_args} --max-downloads 1")[
            "stored"
        ]
        == 1
    )
    assert run("extract --bronze @bronze --silver @silver") == {"extracted": 1}
    assert (
        run(f"enrich {table_args} --publish json --publish-option path=@outside")[
            "written"
        ]
        == 1
    )
    assert list((tmp_path / "outside").glob("load_id=*/*.json"))
    assert (
        run(
            f"daily-refresh --index-pages %index_pages.parquet {web_args} {table_args}"
        )["written"]
        == 3
    )
    report = run(
        f"crawl-and-extract --portal http://h/dead {web_args} --silver @silver"
    )
    assert report["bad_index_pages"] == 1
    assert (
        run(f"visit-portals --portal http://h/old --visits @visits {web_args}")[
            "failed"
        ]
        == 0
    )
    assert run(f"crawl --visits @visits {web_args}")["bad_index_pages"] == 0
    assert (
        run(f"update-changed --input %fetch_replies.parquet {web_args} {table_args}")[
            "documents"
        ]
        == 0
    )
    assert run(f"refresh-pages --input %fetch_replies.parquet {web_args}") == {
        "replaced": 0
    }
    assert (
        run(f"backfill {table_args}")
        == run(f"refresh-edited {table_args}")
        == {"written": 0}
    )
    assert run("refresh-texts --bronze @bronze --silver @silver") == {"replaced": 0}
    assert run("compact-table --table @warehouse")["n_rows"] == 4
    assert run("compact-ledger --ledger @ledger") == {"lines": 4}
    assert run(
        "repair-vectors --warehouse @warehouse --recorded-models %model_replies.parquet"
    )
    assert (
        run("publish-documents --warehouse @warehouse --collections @c --name d")[
            "points"
        ]
        == 2
    )
    for layer in ("bronze", "silver"):
        assert run(f"export-layer --{layer} @{layer} --folder @bucket") == {
            "set_aside": 0
        }
        import_reports = [
            run(f"import-folder --folder @bucket --{layer} @{layer}2") for _ in "ab"
        ]
        assert import_reports == [{"imported": 4}, {"imported": 0}]


def test_ticket_flow(run, spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for question in ("boleto", "senha"):
        summary = awkward.summary(pergunta_principal=question)
        (tmp_path / f"inbox/{question}.json").write_text(awkward.envelope(summary))
    source_args = "--ticket-folder @inbox --snapshots @gold"
    collection_args = "--collections @c --name t"
    assert run(f"snapshot {source_args} --encoder hashing:512 --at 1")["passages"] == 2
    assert (
        run(f"snapshot-changes {source_args} --encoder hashing:512 --at 2")["passages"]
        == 2
    )
    assert run(f"rebuild-collection --snapshots @gold {collection_args}")["points"] == 4
    assert (
        run(f"refresh-index {source_args} {collection_args} --encoder hashing:512")[
            "points"
        ]
        == 6
    )
    assert run("prune-snapshots --snapshots @gold")["pruned"] == 0
    run(
        f"search {collection_args} --encoder hashing:512 --question senha --top 1 --output @hits"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/hits"), "source_file"
    ) == [("senha.json",)]


def test_live_collection_and_reports(run, spark, datasets, tmp_path):
    collection_args = "--collections @c --name live"
    assert run(
        f"upsert-points --input %point_upserts.parquet {collection_args} --delivery 1"
    )["points"]
    (tmp_path / "feed").mkdir()
    shutil.copy(f"{datasets['awkward']}/search_questions.parquet", tmp_path / "feed")
    run(
        f"stream-questions --feed @feed {collection_args} --top 2 --output @answers"
        " --checkpoint @progress"
    )
    assert Table(spark, tmp_path / "answers").read().count() == 8
    assert run(
        "answer-requests --input %embed_requests.parquet --output @r --encoder hashing:8"
    )
    run("import-snapshots --input %ticket_snapshots.parquet --snapshots @gold")
    assert (
        run("rebuild-collection --snapshots @gold --collections @c --name t")[
            "dimension"
        ]
        == 64
    )
    with pytest.raises(ValueError, match="cannot be compacted"):
        run("compact-table --table @gold")
    assert "n_texts" in run("report --query snapshots.passage_length_stats --data %")


def test_new_collection_infers_dimension_and_supports_migration(run, spark, tmp_path):
    dimensions = [32, 1024, 1024]
    upserts = [
        (n, 0, awkward.at(0), n, awkward.vector(n, dim), None)
        for n, dim in enumerate(dimensions)
    ]
    spark.createDataFrame(upserts, POINT_UPSERTS).write.parquet(f"{tmp_path}/writes")
    collection_args = "--collections @c --name live"
    report = run(f"upsert-points --input @writes {collection_args} --delivery 1")
    assert report == {"points": 2, "rejected": 1}
    report = run(f"migrate-collection {collection_args} --encoder hashing:16")
    assert report == {"migrated": 2, "caught_up": 0, "dimension": 16}


def test_enrich_requires_explicit_model_selection(run):
    with pytest.raises(SystemExit):
        run("enrich --silver @silver --ledger @ledger --warehouse @warehouse")


@pytest.mark.parametrize(
    ("table", "command"),
    [
        (
            "silver_blobs",
            "stream-enrich --ledger @ledger --warehouse @out --stand-in-models",
        ),
        ("bronze_blobs", "stream-extract --silver @out"),
        ("index_pages", "stream-links --output @out"),
        ("fetch_replies", "stream-fetch-errors --output @out"),
        (
            "ticket_files",
            "stream-tickets --collections @ --name out --encoder hashing:8",
        ),
        ("point_upserts", "stream-points --collections @ --name out"),
        (
            "embed_requests",
            "stream-requests --output @out --encoder acervo.queries.tickets:ENCODER",
        ),
    ],
)
def test_stream_processes_available_data_and_exits(
    run, spark, datasets, tmp_path, table, command
):
    (tmp_path / "feed").mkdir()
    shutil.copy(f"{datasets['awkward']}/{table}.parquet", tmp_path / "feed")
    run(f"{command} --feed @feed --checkpoint @progress")
    assert Table(spark, tmp_path / "out").read().count() > 0
