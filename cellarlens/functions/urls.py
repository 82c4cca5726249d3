"""URL and document-name rules as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarlens.schemas import DOCUMENT_PREFIX, DOWNLOAD_DIR, RECEIPT_ENDPOINT

_SCHEME = r"^([A-Za-z][A-Za-z0-9+.-]*):"
_ORIGIN = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)"
# A quoted value assigned to location.href: blanks around '=' allowed, trailing script ignored.
_HREF = r"""location\.href\s*=\s*(?:'([^']*)'|"([^"]*)")"""


def absolute_url(page_url: Column, href: Column) -> Column:
    """`//host/x` takes the page's scheme; `/x` takes its scheme, host and port; others pass."""
    scheme = F.regexp_extract(page_url, _SCHEME, 1)
    origin = F.regexp_extract(page_url, _ORIGIN, 1)
    return (F.when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
            .when(href.startswith("/"), F.concat(origin, href))
            .otherwise(href))


def location_href(onclick: Column) -> Column:
    """The quoted value assigned to `location.href` in an onclick script, else NULL."""
    matched = F.regexp_extract(onclick, _HREF, 0) != ""
    value = F.concat(F.regexp_extract(onclick, _HREF, 1), F.regexp_extract(onclick, _HREF, 2))
    return F.when(matched, value)


def order_id_from_url(url: Column) -> Column:
    """The digits after `orderNumber=TWSWEB-`, leading zeros kept; empty when absent."""
    return F.coalesce(F.regexp_extract(url, r"orderNumber=" + DOCUMENT_PREFIX + r"([0-9]+)", 1), F.lit(""))


def order_id_from_number(order_number: Column) -> Column:
    """The digits after a leading `TWSWEB-` of an order number; empty when absent."""
    return F.coalesce(F.regexp_extract(order_number, "^" + DOCUMENT_PREFIX + r"([0-9]+)", 1), F.lit(""))


def receipt_url(order_number: Column, endpoint: str = RECEIPT_ENDPOINT) -> Column:
    """The receipt download URL of an order number, appended unencoded."""
    return F.concat(F.lit(endpoint), order_number)


def archive_path(kind: Column, order_id: Column, root: str = DOWNLOAD_DIR) -> Column:
    """Canonical archive name of a matched receipt or notes document."""
    return (F.when(kind == "receipt", F.concat(F.lit(f"{root}/receipts/receipt_"), order_id, F.lit(".pdf")))
            .when(kind == "notes", F.concat(F.lit(f"{root}/wine_notes/wine_notes_"), order_id, F.lit(".pdf"))))


def document_path(kind: Column, key: Column, root: str = DOWNLOAD_DIR) -> Column:
    """Where a document is filed: receipts and notes by order id under `root`, page
    snapshots by order number under `order_details`; an empty or NULL number gives
    `unknown_order.pdf`."""
    number = F.coalesce(F.nullif(key, F.lit("")), F.lit("unknown_order"))
    return (F.when(kind == "snapshot", F.concat(F.lit("order_details/"), number, F.lit(".pdf")))
            .otherwise(archive_path(kind, key, root)))
