"""What jobs write beside the table that they return."""

import pytest
from pyspark.sql import functions as F

from quantlane.plans import adverts, exports, pairs
from quantlane.sources.tables import read_table


def test_export_load_reports_bad_rows_and_gaps(spark, odd_dir, tmp_path):
    series = exports.export_series_load(spark, odd_dir, str(tmp_path / "out"))
    faults, gaps = (spark.read.parquet(str(tmp_path / "out" / n)) for n in ("quarantine", "gaps"))
    raw = read_table(spark, odd_dir, "export_months")
    assert faults.filter("reason IS NULL").isEmpty()
    assert raw.distinct().count() <= series.count() + faults.count() <= raw.count()
    spans = series.groupBy("series_id").agg(F.max("t").alias("t")).agg(F.sum("t")).first()[0]
    assert gaps.count() == spans - series.count()


def test_bars_without_a_price_are_listed(spark, odd_dir, tmp_path):
    filled = pairs.bars_gap_fill(spark, odd_dir, str(tmp_path / "out"))
    missing = spark.read.parquet(str(tmp_path / "out" / "missing_prices"))
    assert missing.filter("adjusted IS NULL").count() == filled.filter("was_missing").count() > 0


def test_company_map_gives_the_ids_of_the_adverts(spark, odd_dir, tmp_path):
    found = adverts.company_resolution(spark, odd_dir, folder=str(tmp_path / "out"))
    names = spark.read.parquet(str(tmp_path / "out" / "companies"))
    assert names.count() == found.select("company_clean").distinct().count()
    wrong = found.join(names, F.col("company_clean") == F.col("name")).filter(found.company_id != names.company_id)
    assert wrong.isEmpty()


def test_dense_matrix_is_written_with_a_header(spark, data_root, tmp_path):
    found = adverts.dense_matrix_extract(spark, f"{data_root}/sf0.001", 5, str(tmp_path / "out"))
    table = spark.read.option("header", True).option("escape", '"').option("maxColumns", 20000).csv(str(tmp_path / "out" / "matrix"))
    assert table.count() == found.select("Id").distinct().count() == 5
    assert sorted(table.columns[1:]) == sorted(r.feature for r in found.select("feature").distinct().collect())
    totals = {r.Id: r.total for r in found.groupBy("Id").agg(F.sum("value").alias("total")).collect()}
    for row in table.collect():
        assert sum(float(v) for v in row[1:]) == pytest.approx(totals[int(row.Id)])
