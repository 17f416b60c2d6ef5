, c AS (
    SELECT c.ArchiveVersion, c.PostId, list({'comment_id': c.Id, 'author': coalesce(u.DisplayName, c.UserDisplayName), 'text': c.Text}
                                            ORDER BY c.CreationDate, c.Id) AS comments
    FROM (SELECT DISTINCT ON (ArchiveVersion, Id) * FROM qa_comments) c
    LEFT JOIN users u ON u.ArchiveVersion = c.ArchiveVersion AND u.Id = c.UserId GROUP BY ALL
), p AS (
    SELECT p.*, coalesce(u.DisplayName, p.OwnerDisplayName) AS author, coalesce(c.comments, []) AS comments
    FROM posts p LEFT JOIN users u ON u.ArchiveVersion = p.ArchiveVersion AND u.Id = p.OwnerUserId
    LEFT JOIN c ON c.ArchiveVersion = p.ArchiveVersion AND c.PostId = p.Id
), a AS (
    SELECT q.ArchiveVersion, q.Id, list({'answer_id': a.Id, 'accepted': coalesce(a.Id = q.AcceptedAnswerId, false), 'score': a.Score,
                                         'author': a.author, 'body': a.Body, 'comments': a.comments}
                                        ORDER BY coalesce(a.Id = q.AcceptedAnswerId, false) DESC, a.Score DESC, a.Id) AS answers
    FROM p q JOIN p a ON a.ArchiveVersion = q.ArchiveVersion AND a.ParentId = q.Id AND a.PostTypeId = 2 WHERE q.PostTypeId = 1 GROUP BY ALL
), t AS (
    SELECT ArchiveVersion, Id, list(tag ORDER BY "at") AS tags
    FROM (SELECT ArchiveVersion, Id, tag, min("at") AS "at"
          FROM (SELECT ArchiveVersion, Id, unnest(string_split(Tags, '|')) AS tag, generate_subscripts(string_split(Tags, '|'), 1) AS "at"
                FROM posts WHERE Tags IS NOT NULL)
          WHERE trim(tag) <> '' GROUP BY ALL) GROUP BY ALL
)
SELECT p.ArchiveVersion AS archiveversion, p.Id AS question_id, p.Title AS title, p.Body AS body, p.author,
       coalesce(t.tags, []) AS tags, p.comments, coalesce(a.answers, []) AS answers
FROM p LEFT JOIN a ON a.ArchiveVersion = p.ArchiveVersion AND a.Id = p.Id LEFT JOIN t ON t.ArchiveVersion = p.ArchiveVersion AND t.Id = p.Id
WHERE p.PostTypeId = 1
