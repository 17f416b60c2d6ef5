, i AS (
    SELECT * FROM qa_posts_incoming
    QUALIFY row_number() OVER (PARTITION BY ArchiveVersion, Id ORDER BY LastActivityDate DESC NULLS LAST, Score DESC NULLS LAST) = 1
), km AS (SELECT ArchiveVersion, Id, row_number() OVER (ORDER BY ArchiveVersion, Id) AS new_id FROM posts), km_all AS (
    SELECT * FROM km UNION ALL
    SELECT ArchiveVersion, Id, (SELECT max(new_id) FROM km) + row_number() OVER (ORDER BY ArchiveVersion, Id)
    FROM i ANTI JOIN km USING (ArchiveVersion, Id)
), ku AS (SELECT ArchiveVersion, Id, row_number() OVER (ORDER BY ArchiveVersion, Id) AS new_id FROM users), later AS (
    SELECT i.ArchiveVersion, i.Id FROM i JOIN posts p USING (ArchiveVersion, Id)
    WHERE coalesce(i.LastActivityDate, '-infinity') > coalesce(p.LastActivityDate, '-infinity')
       OR (i.LastActivityDate IS NOT DISTINCT FROM p.LastActivityDate AND i.Score > p.Score)
), s AS (
    SELECT *, 'unchanged' AS change FROM posts ANTI JOIN later USING (ArchiveVersion, Id)
    UNION ALL BY NAME SELECT *, 'updated' AS change FROM i SEMI JOIN later USING (ArchiveVersion, Id)
    UNION ALL BY NAME SELECT *, 'inserted' AS change FROM i ANTI JOIN km USING (ArchiveVersion, Id)
)
-- Stored rows resolve among stored posts only; merged ones among all.
SELECT s.Id AS originalid, s.ArchiveVersion AS archiveversion, k.new_id AS id, s.PostTypeId AS posttypeid, s.CreationDate AS creationdate,
       s.Score AS score, s.ViewCount AS viewcount, s.Body AS body, o.new_id AS owneruserid, s.LastActivityDate AS lastactivitydate,
       s.Title AS title, s.Tags AS tags, s.AnswerCount AS answercount, s.CommentCount AS commentcount, s.ContentLicense AS contentlicense,
       p.new_id AS parentid, e.new_id AS lasteditoruserid, s.LastEditDate AS lasteditdate, a.new_id AS acceptedanswerid,
       s.ClosedDate AS closeddate, s.LastEditorDisplayName AS lasteditordisplayname, s.CommunityOwnedDate AS communityowneddate,
       s.FavoriteCount AS favoritecount, s.OwnerDisplayName AS ownerdisplayname, s.change
FROM s JOIN km_all k ON k.ArchiveVersion = s.ArchiveVersion AND k.Id = s.Id
LEFT JOIN ku o ON o.ArchiveVersion = s.ArchiveVersion AND o.Id = s.OwnerUserId
LEFT JOIN ku e ON e.ArchiveVersion = s.ArchiveVersion AND e.Id = s.LastEditorUserId
LEFT JOIN km_all p ON p.ArchiveVersion = s.ArchiveVersion AND p.Id = s.ParentId
    AND (s.change <> 'unchanged' OR p.new_id <= (SELECT max(new_id) FROM km))
LEFT JOIN km_all a ON a.ArchiveVersion = s.ArchiveVersion AND a.Id = s.AcceptedAnswerId
    AND (s.change <> 'unchanged' OR a.new_id <= (SELECT max(new_id) FROM km))
