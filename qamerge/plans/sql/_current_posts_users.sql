-- Shared prefix: one current row per (ArchiveVersion, Id) of posts and users.
WITH posts AS (
    SELECT * FROM qa_posts
    QUALIFY row_number() OVER (PARTITION BY ArchiveVersion, Id
                               ORDER BY LastActivityDate DESC NULLS LAST, Score DESC NULLS LAST) = 1
), users AS (
    SELECT * FROM qa_users
    QUALIFY row_number() OVER (PARTITION BY ArchiveVersion, Id
                               ORDER BY LastAccessDate DESC NULLS LAST, Reputation DESC NULLS LAST) = 1
)
