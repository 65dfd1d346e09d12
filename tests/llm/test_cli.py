"""Tests for the corpus job CLI."""

from seepwatch import cli
from seepwatch.llm.__main__ import main


def test_rerun_updates_persisted_slot_map(spark, corpus_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    for version, num_shards in enumerate((3, 4), 1):
        result_path = str(tmp_path / f"result-{version}")
        options = [
            "--shards",
            str(num_shards),
            "--output-dir",
            str(tmp_path),
            "--result",
            result_path,
        ]
        main(["shard_assignment", corpus_dir, *options])
        actual = spark.read.parquet(result_path).selectExpr(
            "max(map_version)", "count(DISTINCT shard)"
        )
        assert tuple(actual.first()) == (version, num_shards)
