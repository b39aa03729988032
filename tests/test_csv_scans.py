"""CSV scans: large files are split, quoted line breaks stay whole, bad lines fail."""

import pytest

from tillcast.sources.raw import scan_prices_csv

HEADER = "store_id,item_id,wm_yr_wk,sell_price\n"


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield spark
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def prices(spark, tmp_path, *lines):
    (tmp_path / "prices.csv").write_text(HEADER + "".join(lines), newline="")
    return scan_prices_csv(spark, str(tmp_path / "prices.csv"))


def test_one_large_file_is_parsed_by_many_tasks(small_splits, tmp_path):
    lines = [f'S_{i % 7}," item ""{i}"", né",{11101 + i % 50},{i / 4}\n' for i in range(5000)]
    table = prices(small_splits, tmp_path, *lines)
    assert table.rdd.getNumPartitions() >= 5
    rows = {r.item_id: r for r in table.collect()}
    assert len(rows) == 5000 and rows[' item "3", né'].sell_price == 0.75


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_quoted_line_breaks_stay_in_their_field(small_splits, tmp_path, line_end):
    plain = [f"S,i{i},11101,1.0\n" for i in range(3000)]
    table = prices(small_splits, tmp_path, *plain, f'S,"two{line_end}lines",11101,2.0\n', *plain)
    assert table.count() == 6001
    assert table.where("sell_price = 2").first().item_id.split() == ["two", "lines"]


@pytest.mark.parametrize("bad", ["S,i,11101\n", "S,i,11101,1.0,x\n", "S,i,week,1.0\n", "   \n"])
def test_malformed_lines_fail(small_splits, tmp_path, bad):
    plain = [f"S,i{i},11101,1.0\n" for i in range(3000)]
    with pytest.raises(Exception):
        prices(small_splits, tmp_path, *plain, bad, *plain).select("store_id").collect()


def test_a_file_with_only_a_header_has_no_rows(spark, tmp_path):
    assert prices(spark, tmp_path).count() == 0
