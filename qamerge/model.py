"""The declared eight-table model of a merged site export.

Each table is declared once: its columns in storage order, the declared SQL
type, whether the column is NOT NULL, its maximum length for ``varchar(n)``
and which table a foreign key points at.  Everything else (Spark schemas,
casts, constraint checks, the XML field lists) is derived from these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str                 # declared name, as written in the export (e.g. "OwnerUserId")
    sql_type: str             # serial, integer, smallint, boolean, timestamp, uuid, text, varchar, varchar(n)
    not_null: bool = False
    references: str | None = None   # parent table key ("users" or "posts") for a foreign key

    @property
    def lower(self) -> str:
        return self.name.lower()

    @property
    def max_length(self) -> int | None:
        if self.sql_type.startswith("varchar("):
            return int(self.sql_type[len("varchar("):-1])
        return None

    @property
    def required(self) -> bool:
        """NOT NULL as declared; serial keys are required too."""
        return self.not_null or self.sql_type == "serial"

    def spark_type(self) -> T.DataType:
        """Spark type of the merged column; ids and references are widened to 64 bits."""
        if self.sql_type == "serial" or self.references or self.name in ("OriginalId", "AccountId"):
            return T.LongType()
        return {
            "integer": T.IntegerType(),
            "smallint": T.ShortType(),
            "boolean": T.BooleanType(),
            "timestamp": T.TimestampNTZType(),
            "date": T.DateType(),
        }.get(self.sql_type, T.StringType())


@dataclass(frozen=True)
class Table:
    key: str                  # lower-case merged table name, e.g. "postlinks"
    name: str                 # declared name, e.g. "PostLinks"
    raw: str                  # raw Parquet table, e.g. "qa_post_links"
    columns: tuple[Column, ...]
    keeps_lineage: bool = False   # Users and Posts keep OriginalId and ArchiveVersion
    raw_order: tuple[str, ...] = field(default=())   # field order of the raw export

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name or c.lower == name.lower():
                return c
        raise KeyError(name)

    @property
    def foreign_keys(self) -> list[Column]:
        return [c for c in self.columns if c.references]

    @property
    def xml_fields(self) -> list[Column]:
        """Fields carried by the XML export: the declared ones minus the loader's lineage."""
        return [c for c in self.columns if c.name not in ("OriginalId", "ArchiveVersion")]

    @property
    def xml_field_order(self) -> list[str]:
        """XML fields in the order of the raw export (falls back to declared order)."""
        names = [c.name for c in self.xml_fields]
        if self.raw_order:
            return [n for n in self.raw_order if n in names] + [n for n in names if n not in self.raw_order]
        return names

    def spark_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.lower, c.spark_type(), not c.required)
                             for c in self.columns])


def _c(name, sql_type, not_null=False, references=None):
    return Column(name, sql_type, not_null, references)


# Declared tables of the merged model, columns in storage order, as the
# relational schema of the merged database declares them (NOT NULL flags,
# varchar limits and the fifteen foreign keys included).
BADGES = Table("badges", "Badges", "qa_badges", (
    _c("Id", "serial"), _c("UserId", "integer", True, "users"), _c("Name", "varchar(50)", True),
    _c("Date", "timestamp", True), _c("Class", "smallint", True), _c("TagBased", "boolean", True),
), raw_order=("Id", "UserId", "Name", "Date", "Class", "TagBased"))

COMMENTS = Table("comments", "Comments", "qa_comments", (
    _c("Id", "serial"), _c("PostId", "integer", True, "posts"), _c("Score", "integer", True),
    _c("Text", "varchar(600)", True), _c("CreationDate", "timestamp", True),
    _c("UserId", "integer", False, "users"), _c("UserDisplayName", "varchar(30)"),
), raw_order=("Id", "PostId", "Score", "Text", "CreationDate", "UserId", "UserDisplayName"))

POST_HISTORY = Table("posthistory", "PostHistory", "qa_post_history", (
    _c("Id", "serial"), _c("PostHistoryTypeId", "smallint", True), _c("PostId", "integer", False, "posts"),
    _c("RevisionGUID", "uuid", True), _c("CreationDate", "timestamp", True),
    _c("UserId", "integer", False, "users"), _c("Text", "text"), _c("ContentLicense", "varchar"),
    _c("Comment", "varchar(400)"), _c("UserDisplayName", "varchar(40)"),
), raw_order=("Id", "PostHistoryTypeId", "PostId", "RevisionGUID", "CreationDate", "UserId",
              "UserDisplayName", "Comment", "Text", "ContentLicense"))

POST_LINKS = Table("postlinks", "PostLinks", "qa_post_links", (
    _c("Id", "serial"), _c("CreationDate", "timestamp", True), _c("PostId", "integer", True, "posts"),
    _c("RelatedPostId", "integer", False, "posts"), _c("LinkTypeId", "smallint", True),
), raw_order=("Id", "CreationDate", "PostId", "RelatedPostId", "LinkTypeId"))

POSTS = Table("posts", "Posts", "qa_posts", (
    _c("OriginalId", "integer", True), _c("ArchiveVersion", "smallint", True), _c("Id", "serial"),
    _c("PostTypeId", "smallint", True), _c("CreationDate", "timestamp", True), _c("Score", "integer", True),
    _c("ViewCount", "integer"), _c("Body", "text"), _c("OwnerUserId", "integer", False, "users"),
    _c("LastActivityDate", "timestamp"), _c("Title", "varchar(250)"), _c("Tags", "varchar(250)"),
    _c("AnswerCount", "integer"), _c("CommentCount", "integer"), _c("ContentLicense", "varchar"),
    _c("ParentId", "integer", False, "posts"), _c("LastEditorUserId", "integer", False, "users"),
    _c("LastEditDate", "timestamp"), _c("AcceptedAnswerId", "integer", False, "posts"),
    _c("ClosedDate", "timestamp"), _c("LastEditorDisplayName", "varchar(40)"),
    _c("CommunityOwnedDate", "timestamp"), _c("FavoriteCount", "integer"),
    _c("OwnerDisplayName", "varchar(40)"),
), keeps_lineage=True, raw_order=(
    "Id", "PostTypeId", "AcceptedAnswerId", "ParentId", "CreationDate", "Score", "ViewCount", "Body",
    "OwnerUserId", "OwnerDisplayName", "LastEditorUserId", "LastEditorDisplayName", "LastEditDate",
    "LastActivityDate", "Title", "Tags", "AnswerCount", "CommentCount", "FavoriteCount", "ClosedDate",
    "CommunityOwnedDate", "ContentLicense"))

TAGS = Table("tags", "Tags", "qa_tags", (
    _c("Id", "serial"), _c("TagName", "varchar(35)"), _c("Count", "integer", True),
    _c("IsRequired", "boolean"), _c("ExcerptPostId", "integer", False, "posts"),
    _c("WikiPostId", "integer", False, "posts"), _c("IsModeratorOnly", "boolean"),
), raw_order=("Id", "TagName", "Count", "ExcerptPostId", "WikiPostId", "IsRequired", "IsModeratorOnly"))

USERS = Table("users", "Users", "qa_users", (
    _c("OriginalId", "integer", True), _c("ArchiveVersion", "smallint", True), _c("Id", "serial"),
    _c("Reputation", "integer", True), _c("CreationDate", "timestamp", True),
    _c("DisplayName", "varchar(40)"), _c("LastAccessDate", "timestamp", True),
    _c("WebsiteUrl", "varchar(200)"), _c("Location", "varchar(100)"), _c("AboutMe", "text"),
    _c("Views", "integer", True), _c("UpVotes", "integer", True), _c("DownVotes", "integer", True),
    _c("AccountId", "integer"),
), keeps_lineage=True, raw_order=(
    "Id", "Reputation", "CreationDate", "DisplayName", "LastAccessDate", "WebsiteUrl", "Location",
    "AboutMe", "Views", "UpVotes", "DownVotes", "AccountId"))

VOTES = Table("votes", "Votes", "qa_votes", (
    _c("Id", "serial"), _c("PostId", "integer", False, "posts"), _c("VoteTypeId", "smallint", True),
    _c("CreationDate", "timestamp"), _c("UserId", "integer", False, "users"), _c("BountyAmount", "integer"),
), raw_order=("Id", "PostId", "VoteTypeId", "CreationDate", "UserId", "BountyAmount"))

# Load order: parents before children.
TABLES: dict[str, Table] = {t.key: t for t in (USERS, BADGES, POSTS, TAGS, POST_LINKS, POST_HISTORY, COMMENTS, VOTES)}

# Declared names in any case map to the spec (file stems such as "posts.xml" match case-insensitively).
BY_DECLARED_NAME: dict[str, Table] = {t.name.lower(): t for t in TABLES.values()}

# The fifteen declared foreign keys as (child table key, column).
FOREIGN_KEYS: list[tuple[str, Column]] = [(t.key, c) for t in TABLES.values() for c in t.foreign_keys]

# How a repeated natural key picks its current row: the ordering columns, latest first.
CURRENT_ROW_ORDER = {
    "qa_posts": ("LastActivityDate", "Score"),
    "qa_users": ("LastAccessDate", "Reputation"),
}
