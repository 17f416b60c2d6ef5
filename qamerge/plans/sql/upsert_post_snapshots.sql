-- After merging the whole export into the oldest versions: the newest version per key, ids kept.
WITH km AS (SELECT ArchiveVersion, Id, row_number() OVER (ORDER BY ArchiveVersion, Id) AS new_id
            FROM (SELECT DISTINCT ArchiveVersion, Id FROM qa_posts)),
newest AS (SELECT * FROM qa_posts QUALIFY row_number() OVER (PARTITION BY ArchiveVersion, Id
           ORDER BY LastActivityDate DESC NULLS LAST, Score DESC NULLS LAST) = 1),
v AS (SELECT ArchiveVersion, Id, count(DISTINCT qa_posts) AS versions FROM qa_posts GROUP BY 1, 2)
SELECT km.new_id AS id, n.ArchiveVersion AS archiveversion, n.Id AS originalid, n.Score AS score,
       n.LastActivityDate AS lastactivitydate, v.versions
FROM newest n JOIN km USING (ArchiveVersion, Id) JOIN v USING (ArchiveVersion, Id)
