from hanok.__main__ import main


def test_feed_ingest_command_writes_its_tables(spark, sf_dir, tmp_path, capsys):
    out = tmp_path / "ingest"
    main(["feed-ingest", "--data", sf_dir, "--out", str(out)])
    assert "feed-ingest:" in capsys.readouterr().out
    for table in ("quarantine", "state", "clean_transactions", "price_by_usage"):
        assert (out / table).exists()
    assert spark.read.parquet(str(out / "price_by_usage")).count() > 0


def test_stream_command_drains_and_stops(spark, sf_dir, tmp_path):
    out, cp = tmp_path / "out", tmp_path / "cp"
    main(["stream", "ingest-pages", "--source", f"{sf_dir}/feed_pages.parquet", "--out", str(out), "--checkpoint", str(cp), "--once"])
    assert spark.read.parquet(str(out / "records")).count() > 0
