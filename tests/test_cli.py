import pytest

from tallystar import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores, settings: spark)


def test_passes_options_to_query_and_writes_result(spark, sample, target):
    cli.main(
        [
            "top_customers_per_country",
            "--source",
            sample,
            "--top",
            "2",
            "--output",
            target,
        ]
    )
    assert {row.sales_rank for row in spark.read.parquet(target).collect()} == {1, 2}


def test_prints_result_by_default(empty, capsys):
    cli.main(["total_sales", "--source", empty])
    assert "0.00" in capsys.readouterr().out


def test_parses_spark_conf():
    options = cli.build_parser().parse_args(
        ["total_sales", "--source", ".", "--conf", "a.b=c=d"]
    )
    assert options.conf == [("a.b", "c=d")]


def test_requires_source_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["total_sales"])
    assert "--source" in capsys.readouterr().err


def test_help_lists_every_command():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.COMMANDS)
