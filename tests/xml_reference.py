"""A sequential, single-process reading of dump lines used to check the Spark reader.

It walks each file line by line, exactly as the element rules are worded,
and parses each element with the standard library's XML parser.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections import defaultdict

PATH = re.compile(r"archive-(\d+)/([^/]+)\.xml$")
DECLARATION = re.compile(r"^<\?xml\s[^<>]*\?>\s*$")
ROOT_OPEN = re.compile(r"^<[A-Za-z_][-A-Za-z0-9_.:]*\s*>\s*$")
ROOT_CLOSE = re.compile(r"^</[A-Za-z_][-A-Za-z0-9_.:]*\s*>\s*$")


def _strip(line: str) -> str:
    return re.sub(r"^[\s﻿]+", "", line)


def read(rows):
    """rows: iterable of (path, line_no, line).  Returns (elements, quarantine, headers)."""
    files = defaultdict(list)
    for path, line_no, line in rows:
        files[path].append((line_no, line))
    elements, quarantine, headers = [], [], []
    for path, lines in files.items():
        lines.sort()
        m = PATH.search(path)
        archive, stem = int(m.group(1)), m.group(2)
        open_el = None

        def close(complete):
            first, parts = open_el
            text = "\n".join(parts)
            if not complete:
                quarantine.append((path, first, text, "incomplete"))
                return
            try:
                el = ET.fromstring(text)
            except ET.ParseError:
                quarantine.append((path, first, text, "malformed"))
                return
            elements.append((stem, archive, first, dict(el.attrib)))

        for line_no, line in lines:
            s = _strip(line)
            ends = line.rstrip().endswith("/>")
            if s.startswith("<row"):
                if open_el:
                    close(False)
                open_el = (line_no, [line])
                if ends:
                    close(True)
                    open_el = None
            elif s.startswith("</"):
                if open_el:
                    close(False)
                    open_el = None
                if ROOT_CLOSE.match(s):
                    headers.append((path, line_no))
                else:
                    quarantine.append((path, line_no, line, "stray"))
            elif open_el:
                open_el[1].append(line)
                if ends:
                    close(True)
                    open_el = None
            elif s == "" or DECLARATION.match(s) or ROOT_OPEN.match(s):
                headers.append((path, line_no))
            else:
                quarantine.append((path, line_no, line, "stray"))
        if open_el:
            close(False)
    return elements, quarantine, headers
