"""XML survey pages to JSON record texts (a small per-page helper).

A page holds ``<results>`` with one ``<item>`` per record.  An element with
children becomes an object, repeated children become a list, a leaf becomes
its text, and an empty element becomes null.  Elements that always hold list
values in the form keep a list even when they occur once.
"""

from __future__ import annotations

import json
import re
import xml.etree.ElementTree as ET

# Form fields whose values are lists even with a single element.
LIST_FIELDS = frozenset({"group_taxa", "position", "tags", "_attachments"})


def _value(elem: ET.Element):
    children = list(elem)
    if not children:
        return elem.text if elem.text else None
    out: dict = {}
    repeated: set[str] = set()
    for child in children:
        tag, val = child.tag, _value(child)
        if tag in LIST_FIELDS:
            out.setdefault(tag, []).append(val)
        elif tag in repeated:
            out[tag].append(val)
        elif tag in out:
            out[tag] = [out[tag], val]
            repeated.add(tag)
        else:
            out[tag] = val
    return out


def page_records(body: str | None) -> tuple[bool, int | None, list[str]]:
    """(parsed, reported total, record JSON texts) of one XML page body."""
    if body is None:
        return False, None, []
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return False, None, []
    results = root.find("results")
    if results is None:
        return False, None, []
    count = root.findtext("count")
    total = int(count) if count and re.fullmatch(r"\s*-?[0-9]{1,18}\s*", count) else None
    records = [json.dumps(_value(item), ensure_ascii=False) for item in results.findall("item")]
    return True, total, records
