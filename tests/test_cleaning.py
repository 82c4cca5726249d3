"""Cleaning rules on small hand-built export lines, and reading export CSV files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cellarlens.operators.cleaning import clean_lines, quarantine_reasons
from cellarlens.operators.merge import current_purchases
from cellarlens.schemas import RAW_LINE_SCHEMA
from cellarlens.sources.exports import read_purchase_csv, read_purchase_exports

BANNER = "\ufeff#Download date: 01/15/2025"
HEADER = ("Product name", "Product code", "Purchase date", "Purchase price", "Drink date")

# Invented export lines covering the edge cases of each cleaning rule.
LINES = [
    (BANNER, None, None, None, None),
    HEADER,
    ("", "SE99", "01/05/2020", "40.00", None),
    ("Côte Rouge, Maison A 2018", "RH101", "03/07/2020", "10.00", "2020 - 2024"),
    ("Côte Rouge, Maison A 2018", "RH101", "03/07/2020", "10.00", "2020 - 2024"),
    ("House Brut NV", "SG202", "3/7/2021", "20.00", "0 - 0"),
    ("2022 Mixed Case", "OC303", "11/30/2021", "100.01", "0 - 0"),
    ("Lot 12345 Reserve 2019", "CH404", "12/31/2022", "50.00", "2025"),
    ('The "Old" Vine 2015', "IT505", "02/30/2022", "100.00", "2018 - 2030"),
    ("#1 Red 2020", "SP606", "06/15/2022", "£9.95", None),
    ("Free Sample", None, "06/15/2022", "0.00", "0 - 0"),
    ("NA", "US707", "07/01/2022", "12.00", "0 - 0"),
    ("   ", "sg1", "2022-06-15", " 12.345 ", "2016-2027"),
    ("Refund 2010", "XX1", "1/2/2023 10:00", "-5.005", None),
    ("Big 1999", "AA1", "13/01/2023", "1,000.00", None),
]


def _lines(spark, rows, export_id=1):
    data = [(export_id, i + 1, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, RAW_LINE_SCHEMA)


def _categories(spark):
    return spark.createDataFrame([("RH", "Rhône"), ("SG", "Sparkling"), ("OC", "Mixed Cases"), ("IT", "Italy"), ("SP", "Spain"), ("US", "USA"), ("AA", "Austria")], "prefix string, label string")


def test_reader_drops_banner_header_and_maps_tokens(spark):
    lines = _lines(spark, LINES)
    redelivered = lines.unionByName(lines.where("line_no <= 5"))
    out = read_purchase_exports(redelivered).orderBy("line_no").collect()
    assert [r.line_no for r in out] == list(range(3, len(LINES) + 1))
    by_line = {r.line_no: r for r in out}
    assert by_line[3].product_name is None and by_line[3].drink_date is None
    assert by_line[12].product_name is None
    assert by_line[10].product_name == "#1 Red 2020"


def test_clean_lines_rules(spark):
    cleaned = clean_lines(read_purchase_exports(_lines(spark, LINES)), _categories(spark))
    rows = {r.line_no: r for r in cleaned.collect()}
    assert sorted(rows) == [4, 5, 6, 7, 8, 9, 10, 11, 13, 14, 15]
    r = rows[4]
    assert (r.purchase_date, r.purchase_price, r.vintage, r.region_code, r.wine_type, r.price_category,
            r.purchase_quarter, r.drink_start_year, r.wine_age_at_purchase) == (
        dt.date(2020, 3, 7), Decimal("10.00"), 2018, "RH", "Rhône", "Under £10", 1, 2020, 2)
    assert rows[6].purchase_date == dt.date(2021, 3, 7) and rows[6].price_category == "£10-20"
    assert rows[6].vintage is None and rows[6].drink_start_year is None
    assert rows[7].price_category == "Over £100" and rows[7].wine_age_at_purchase == -1
    assert rows[8].vintage == 1234 and rows[8].wine_type == "CH" and rows[8].drink_start_year is None
    assert rows[9].purchase_date is None and rows[9].price_category == "£50-100"
    assert rows[10].purchase_price is None and rows[10].price_category is None
    assert rows[11].region_code is None and rows[11].wine_type == "Other" and rows[11].price_category is None
    assert rows[13].product_name == "   " and rows[13].purchase_date is None
    assert rows[13].purchase_price == Decimal("12.35") and rows[13].wine_type == "sg"
    assert rows[13].drink_start_year == 2016
    assert rows[14].purchase_date is None and rows[14].purchase_price == Decimal("-5.01")
    assert rows[14].price_category is None
    assert rows[15].purchase_date is None and rows[15].purchase_price is None


def test_quarantine_reasons(spark):
    held = quarantine_reasons(read_purchase_exports(_lines(spark, LINES))).collect()
    reasons = {(r.line_no, r.reason) for r in held}
    assert (3, "no_name") in reasons and (12, "no_name") in reasons
    assert (9, "bad_date") in reasons and (10, "bad_price") in reasons
    assert (11, "no_code") in reasons and (15, "bad_price") in reasons
    assert not any(line == 4 for line, _ in reasons)


def test_newest_export_replaces_older(spark):
    old = _lines(spark, [BANNER_ROW := (BANNER, None, None, None, None), HEADER,
                         ("Old Wine 2001", "IT1", "01/01/2020", "5.00", None)], export_id=10)
    new = _lines(spark, [BANNER_ROW, HEADER, ("New Wine 2002", "IT2", "01/01/2021", "6.00", None)], export_id=11)
    other = _lines(spark, [("Stray 2003", "IT3", "01/01/2021", "7.00", None)], export_id=99)
    exports = spark.createDataFrame(
        [(10, 1, "a.csv", dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)),
         (11, 1, "b.csv", dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 2))],
        "export_id bigint, member_id bigint, file_name string, downloaded_at timestamp_ntz, landed_at timestamp_ntz")
    out = current_purchases(old.unionByName(new).unionByName(other), exports, _categories(spark)).collect()
    assert [(r.member_id, r.export_id, r.product_name) for r in out] == [(1, 11, "New Wine 2002")]


def test_read_purchase_csv(spark, tmp_path):
    text = (BANNER + "\n" + ",".join(HEADER) + "\n"
            + '"Côte Rouge, Maison A 2018",RH101,03/07/2020,10.00,2020 - 2024\n'
            + '"The ""Old"" Vine 2015",IT505,02/30/2022,100.00,2018 - 2030\n'
            + "#1 Red 2020,SP606,06/15/2022,£9.95,\n")
    for n in (1, 2):
        (tmp_path / f"Member_Purchases_CSV_{n}.csv").write_text(text, encoding="utf-8")
    rows = read_purchase_csv(spark, str(tmp_path)).collect()
    assert len(rows) == 6
    names = sorted({r.product_name for r in rows})
    assert names == ["#1 Red 2020", "Côte Rouge, Maison A 2018", 'The "Old" Vine 2015']
    assert sorted({r.export_id for r in rows}) == [1, 2]


def test_document_paths(spark):
    from pyspark.sql import functions as F

    from cellarlens.functions.urls import document_path

    rows = spark.createDataFrame([("receipt", "1001"), ("notes", "1001"), ("snapshot", "TWSWEB-1"), ("snapshot", ""),
                                  ("snapshot", None)], "kind string, key string")
    got = [r.p for r in rows.select(document_path(F.col("kind"), F.col("key")).alias("p")).collect()]
    assert got == ["Data/receipts/receipt_1001.pdf", "Data/wine_notes/wine_notes_1001.pdf", "order_details/TWSWEB-1.pdf",
                   "order_details/unknown_order.pdf", "order_details/unknown_order.pdf"]
