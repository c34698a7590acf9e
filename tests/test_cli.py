"""The command line entry point."""

from retail_lake.__main__ import main


def test_query_command_writes_partitioned_output(spark, sf_small, tmp_path):
    out = str(tmp_path / "gold")
    assert main(["query", "kpis.gold_kpis_query", "--data-dir", sf_small, "--output", out,
                 "--partition-by", "dt"]) == 0
    written = spark.read.parquet(out)
    assert written.count() > 0 and "dt" in written.columns
