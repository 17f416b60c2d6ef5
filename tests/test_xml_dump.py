"""The dump-line reader against a sequential reading, on the tables and on made-up edge cases."""

from __future__ import annotations

import duckdb
import pytest
import xml_reference
from qamerge.plans.xml_migration import migrate_xml
from qamerge.sources.published import read_published

# Made-up dump lines for the test: a byte-order mark, entities, padded and empty
# values, a bare '&', a row cut short, a row split over two lines, a stray line,
# an undeclared attribute and a lower-case attribute name.
EDGE_LINES = [
    ("archive-7/posts.xml", 1, '﻿<?xml version="1.0" encoding="utf-8"?>'),
    ("archive-7/posts.xml", 2, "<posts>"),
    ("archive-7/posts.xml", 3, '  <row Id="1" PostTypeId="1" Title="  padded  " Body="a &amp;amp; b&#xA;c &lt;p&gt;" Tags="" />'),
    ("archive-7/posts.xml", 5, '  <row Id="2" Title="x & y" />'),
    ("archive-7/posts.xml", 9, '  <row Id="3" PostTypeId="2" Score="1'),
    ("archive-7/posts.xml", 10, '  <row Id="4"'),
    ("archive-7/posts.xml", 12, ' PostTypeId="2" SiteId="9" CreationDate="2020-01-02T03:04:05" score="7" />'),
    ("archive-7/posts.xml", 13, "stray text"),
    ("archive-7/posts.xml", 20, '  <row Id="5" CreationDate="2020-13-02T03:04:05.1" Score=" -3 " ViewCount="x" />'),
    ("archive-7/posts.xml", 1 << 42, "</posts>"),
]


def test_archives_load_from_xml_files(spark, tmp_path):
    # Made-up archives: a repeated Id, a row without an Id, a stray line and a missing author.
    files = {
        "archive-1/Users.xml": ["<users>", '<row Id="7" DisplayName="Ann" Reputation="5" />', "</users>"],
        "archive-1/Posts.xml": ["<posts>", '<row Id="3" PostTypeId="1" OwnerUserId="7" Score="1" />',
                                '<row Id="3" PostTypeId="1" OwnerUserId="7" Score="2" />', "lost words",
                                '<row PostTypeId="1" />', "</posts>"],
        "archive-2/Posts.xml": ["<posts>", '<row Id="1" PostTypeId="1" OwnerUserId="7" Score="9" />', "</posts>"],
    }
    for path, text in files.items():
        target = tmp_path / "files" / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text("\n".join(text) + "\n")
    out = str(tmp_path / "merged")
    report = sorted(tuple(r) for r in migrate_xml(spark, str(tmp_path / "files"), out).collect())
    assert report == [("posts", 1, 2, 2, 1, 0), ("posts", 2, 1, 0, 1, 1), ("users", 1, 1, 0, 1, 0)]
    posts = read_published(spark, out, "posts").orderBy("id")
    assert [(r.id, r.originalid, r.owneruserid, r.score) for r in posts.collect()] == [(1, 3, 1, 1), (2, 1, None, 9)]
    bad = read_published(spark, out, "quarantine").orderBy("line_no")
    assert [(r.path, r.line_no) for r in bad.collect()] == [("archive-1/Posts.xml", 4), ("archive-1/Posts.xml", 5)]


def small_blocks(spark):
    """Reads files in blocks of 4 kB, so that even small ones have many."""
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    return size


# Made-up users: padded, quoted, encoded and empty values, a raw line break, and two malformed rows.
USERS = ['<row Id="1" DisplayName=" Ann " AboutMe="a&#xA;b &amp;lt; c" />', "<row Id='2' DisplayName='say \"hi\"' WebsiteUrl=\"\" />",
         '<row Id="3" DisplayName="x & y" />', '<row Id="4" Id="5" />', '<row Id="6"  AboutMe="two words" Odd.name="é" />']
LAYOUTS = {"one line": ("", " "), "a line each": ("\n", " "), "a line for each attribute": ("\n  ", "\n"), "windows": ("\r\n", " ")}
