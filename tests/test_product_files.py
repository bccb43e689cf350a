"""Product files written by hand: line breaks, quotes, blanks, missing columns and empty fields."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from strata.plans.product_files import load_product_files


def test_files_with_other_columns_share_a_table(spark, tmp_path):
    (tmp_path / "a.csv").write_text('productid,producttype,label,productprice,updated_at\n'
                                    '1,Sales," Café, ""x""\nsecond\r\n line ",2.50,2023-01-01 10:00:00.123456\n'
                                    '2,Sales,"",,2023-01-02 00:00:00\n', newline="")
    (tmp_path / "b.csv").write_text('updated_at,label,productpriceweekly,productid,producttype\n2023-01-03 00:00:00,a\\b ,7.00,1,Rental\n', newline="")
    found = load_product_files(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")], f"files_{uuid.uuid4().hex[:8]}")
    assert [tuple(r) for r in found.orderBy("updated_at").collect()] == [
        ("1", "Sales", ' Café, "x"\nsecond\r\n line ', Decimal("2.50"), None, None, dt.datetime(2023, 1, 1, 10, 0, 0, 123456)),
        ("2", "Sales", None, None, None, None, dt.datetime(2023, 1, 2)),
        ("1", "Rental", "a\\b ", None, None, Decimal("7.00"), dt.datetime(2023, 1, 3))]


def test_unknown_columns_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("productid,colour\n1,red\n")
    with pytest.raises(ValueError, match="colour"):
        load_product_files(spark, [str(tmp_path / "a.csv")], f"files_{uuid.uuid4().hex[:8]}")
