"""Commands that run without a message broker."""

from trendlab import schema
from trendlab.__main__ import epoch_seconds, main
from trendlab.plans import results


def test_results_are_printed(spark, tmp_path, capsys):
    rows = [(3600 * h + 15, f"#h{h}", 2.0, "NEUTRAL", "USA" if h % 2 else "PERU", 1, 1.0, 0.0, 0.1 * h) for h in range(6)]
    results.write_results(spark.createDataFrame(rows, schema.TREND_RESULT), str(tmp_path))
    main(["results", "--table", str(tmp_path), "--from", "1970-01-01T01:00", "--to", "1970-01-01T05:00", "--country", "USA", "--top", "5"])
    printed = capsys.readouterr().out
    assert "#h3" in printed and printed.index("#h3") < printed.index("#h1") and "#h5" not in printed and "#h2" not in printed


def test_times_are_utc():
    assert epoch_seconds("1970-01-02") == 86400 == epoch_seconds("1970-01-02T01:00+01:00")
