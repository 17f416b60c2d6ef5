"""A small hand-worked pair of archives whose merged ids and query results were worked out on paper."""

from __future__ import annotations

import datetime as dt

POSTS_SCHEMA = ("Id bigint, ArchiveVersion smallint, PostTypeId smallint, AcceptedAnswerId bigint, ParentId bigint, "
                "CreationDate timestamp_ntz, Score int, ViewCount int, Body string, OwnerUserId bigint, "
                "OwnerDisplayName string, LastEditorUserId bigint, LastEditorDisplayName string, "
                "LastEditDate timestamp_ntz, LastActivityDate timestamp_ntz, Title string, Tags string, "
                "AnswerCount int, CommentCount int, FavoriteCount int, ClosedDate timestamp_ntz, "
                "CommunityOwnedDate timestamp_ntz, ContentLicense string")
USERS_SCHEMA = ("Id bigint, ArchiveVersion smallint, Reputation int, CreationDate timestamp_ntz, DisplayName string, "
                "LastAccessDate timestamp_ntz, WebsiteUrl string, Location string, AboutMe string, Views int, "
                "UpVotes int, DownVotes int, AccountId bigint")

T0 = dt.datetime(2020, 1, 1)

# (archive, Id, DisplayName, Reputation)
USERS = [(1, -1, "Community", 1), (1, 1, "Meta Ann", 10), (2, -1, "Community", 1), (2, 1, "Ann", 100),
         (2, 2, "Bob", 300), (2, 5, "Cy", 500)]

# (archive, Id, type, day, hour, Score, owner, parent, accepted, tags)
POSTS = [
    (1, 1, 1, 1, 0, 0, 1, None, 2, "|discussion|"),
    (1, 2, 2, 1, 1, -9, -1, 1, None, None),
    (2, 1, 1, 1, 0, 3, 2, None, 2, "|postgresql|index|"),
    (2, 2, 2, 1, 2, 5, 1, 1, None, None),
    (2, 10, 1, 2, 0, 0, 1, None, 11, "|postgresql|index|json|"),
    (2, 11, 2, 2, 6, -2, 2, 10, None, None),
    (2, 20, 1, 3, 12, 0, 1, None, 21, "|postgresql|json|"),
    (2, 21, 2, 3, 11, 0, 5, 20, None, None),
    (2, 30, 1, 4, 0, 0, 1, None, 31, "|postgresql|index|"),
    (2, 31, 2, 4, 1, -7, 99, 30, None, None),
    (2, 40, 1, 5, 0, 0, 1, None, 7, "|postgresql-9.6|index|"),
]

# Expected merged (id, owneruserid, parentid, acceptedanswerid) in the order of POSTS.
MERGED_POSTS = [(1, 2, None, 2), (2, 1, 1, None), (3, 5, None, 4), (4, 4, 3, None), (5, 4, None, 6),
                (6, 5, 5, None), (7, 4, None, 8), (8, 6, 7, None), (9, 4, None, 10), (10, None, 9, None),
                (11, 4, None, None)]


def users_df(spark):
    rows = [(i, a, rep, T0, name, T0, None, None, None, 0, 0, 0, None) for a, i, name, rep in USERS]
    return spark.createDataFrame(rows, USERS_SCHEMA)


def posts_df(spark):
    rows = []
    for a, i, kind, day, hour, score, owner, parent, accepted, tags in POSTS:
        created = dt.datetime(2020, 1, day, hour)
        rows.append((i, a, kind, accepted, parent, created, score, None, f"body {a}/{i}", owner, None, None, None,
                     None, created, None, tags, None, 0, None, None, None, "CC BY-SA 4.0"))
    return spark.createDataFrame(rows, POSTS_SCHEMA)
