"""The command line lists every query and runs one."""

from __future__ import annotations

from wordtide.__main__ import main


def test_query_writes_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "cloud")
    main(["query", "terms_max", sf001, "--output", out])
    assert spark.read.parquet(out).columns == ["word", "metric"]
