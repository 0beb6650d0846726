"""The command-line entry points, run in-process on the test session."""

from logtide.__main__ import main

from .conftest import data_dir


def test_insights_command(spark, workdir, capsys):
    base = data_dir("sf0.001")
    args = ["insights", "--topic", f"{base}/access_topic.parquet", "--dimension", f"{base}/endpoint_categories.parquet",
            "--snapshot", f"{workdir}/snap", "--database", "cli_test_db", "--table", "insights",
            "--serving", f"{workdir}/serving"]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS cli_test_db LOCATION '{workdir}/warehouse'")
    assert main(args) == 0
    assert "rows published" in capsys.readouterr().out
    assert spark.read.parquet(f"{workdir}/snap").count() == spark.table("cli_test_db.insights").count()


def test_trends_command_once(spark, workdir):
    import shutil

    src = f"{workdir}/topic"
    shutil.os.makedirs(src)
    shutil.copy(f"{data_dir('sf0.001')}/access_topic.parquet", f"{src}/part-0.parquet")
    args = ["trends", "--topic", src, "--out", f"{workdir}/out", "--checkpoint", f"{workdir}/ck",
            "--starting-offsets", "earliest", "--once"]
    assert main(args) == 0
    assert spark.read.parquet(f"{workdir}/out/trend-topics-result").count() > 0
