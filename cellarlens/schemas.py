"""Schemas, dictionaries and fixed labels shared by the purchase and order jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The five text fields of a purchase export, in file order, with the header text of each.
EXPORT_FIELDS = ["product_name", "product_code", "purchase_date", "purchase_price", "drink_date"]
EXPORT_HEADER = ["Product name", "Product code", "Purchase date", "Purchase price", "Drink date"]

# Banner that opens each export file (after one optional byte-order mark).
BANNER_PREFIX = "#Download date:"
BYTE_ORDER_MARK = "\ufeff"

# Text that pandas' CSV reader turns into a missing value, matched exactly.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

RAW_LINE_SCHEMA = T.StructType(
    [T.StructField("export_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(name, T.StringType()) for name in EXPORT_FIELDS]
)

# Schema of one export file read straight from CSV: the five fields, all text.
CSV_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in EXPORT_FIELDS])

EXPORTS_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("downloaded_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

SITE_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", T.StringType()),
    ]
)

PRICE_TYPE = T.DecimalType(18, 2)

# Price bands as (label, upper edge in pounds); each band is (previous edge, edge].
# The last band has no upper edge. Prices of zero or less have no band.
PRICE_BANDS = [
    ("Under £10", 10),
    ("£10-20", 20),
    ("£20-50", 50),
    ("£50-100", 100),
    ("Over £100", None),
]
BAND_LABELS = [label for label, _ in PRICE_BANDS]

# Labels that introduce an order number on an order-detail page.
ORDER_LABELS = ["Order No", "Order number", "Order #", "Order no", "OrderNo", "OrderNumber"]

# Class names and texts the order pages use.
TOOLBAR_ROW_CLASS = "order-toolbar__row"
TEXT_COLUMN_CLASS = "order-toolbar__text-column"
TEXT_COLUMN_TITLE_CLASS = "order-toolbar__text-column-title"
ACTIONS_CLASSES = ("order-toolbar__group--pull-right", "order-toolbar__actions")
NOTES_ONCLICK_MARK = "DownloadWineNotesPdf"
RECEIPT_BUTTON_TEXT = "download receipt"

ORDER_DETAILS_PATH = "/my-account/order-details/"
ORDER_HISTORY_PATH = "/my-account/order-history/"
PRODUCT_PATH = "/product/"

# The shop's receipt endpoint; the order number is appended unencoded.
RECEIPT_ENDPOINT = "https://www.cellar-club.example/CustomFileDownload/DownloadInvoice?orderNumber="

DOCUMENT_PREFIX = "TWSWEB-"
DOWNLOAD_DIR = "Data"

ORDER_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("order_number", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("order_total", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("pdf_path", T.StringType()),
        T.StructField("receipts", T.ArrayType(T.StringType())),
        T.StructField("wine_notes", T.ArrayType(T.StringType())),
        T.StructField("wine_links", T.ArrayType(T.StringType())),
        T.StructField("download_dir", T.StringType()),
    ]
)
