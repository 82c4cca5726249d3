"""How single pages are read: decoding, unclosed tags and comments, with hand-written results."""

from __future__ import annotations

import pytest

from cellarlens.functions.html import parse, read_attributes, read_page


@pytest.mark.parametrize("written,read", [
    ("/x?a=1&copy=2&notes=3", "/x?a=1&copy=2&notes=3"),
    ("/x?a=1&amp;b=2", "/x?a=1&b=2"),
    ("/x?a=1&copyright=2", "/x?a=1&copyright=2"),
    ("&pound;5 &#163;5 &#xA3;5 &copy", "£5 £5 £5 ©"),
    ("/x?&unknown;=1", "/x?&unknown;=1"),
])
def test_references_in_attributes(written, read):
    assert read_attributes(f'<a HREF="{written}" href="/second">') == {"href": read}


def test_attribute_spellings():
    assert read_attributes("<a href=/x/1 class='btn small' disabled data-a = \"1>2\"/>") == {
        "href": "/x/1", "class": "btn small", "disabled": None, "data-a": "1>2"}


def test_a_comment_separates_texts():
    page = read_page('<a href="/x">View<!-- old --> all</a><h1>Order No:<!-- 7 --> TWSWEB-7</h1>')
    assert page["anchors"][0]["first_text"] == "View" and page["anchors"][0]["text"] == "View all"
    assert page["marker"] == "Order No: TWSWEB-7"


@pytest.mark.parametrize("html,texts", [
    ('<a href="/1">View<a href="/2">View</a>', ["View", "View"]),
    ('<a href="/1"/>View</a>', ["View"]),
    ('<![foo[x]]><a href="/1">View</a>', ["View"]),
    ('<script/><a href="/0">no</a></script><a href="/1">View</a>', ["View"]),
    ('<p><a href="/1">View', ["View"]),
])
def test_links_of_untidy_pages(html, texts):
    assert [a["text"] for a in read_page(html)["anchors"]] == texts


def test_a_second_button_closes_the_first():
    assert [b["text"] for b in read_page("<button>View<button>Next</button>")["buttons"]] == ["View", "Next"]


def test_void_and_stray_tags():
    root = parse("<div><br>a</b>b</div>c")
    assert root.text() == "abc" and len(root.children) == 2
