-- Q1: per pair, each joined question repeated once per token of its tag string.
, q AS (
    SELECT * FROM posts
    WHERE PostTypeId = 1 AND AcceptedAnswerId IS NOT NULL AND contains(Tags, '|postgresql|')
), tokens AS (
    SELECT unnest(CASE WHEN trim(Tags, '|') <> '' THEN string_split(trim(Tags, '|'), '|') END) AS tag2 FROM q
), pairs AS (
    SELECT 'postgresql' AS tag1, tag2, count(*) AS pair_count
    FROM tokens WHERE tag2 NOT IN ('postgresql', '', ' ', '  ')
    GROUP BY tag2 ORDER BY pair_count DESC, tag2 LIMIT 50
), latency AS (
SELECT p.tag1, p.tag2, q.ArchiveVersion AS archiveversion, q.Id AS question_id, a.Id AS answer_id,
       a.OwnerUserId AS owneruserid, u.Reputation AS reputation,
       greatest(date_diff('microsecond', q.CreationDate, a.CreationDate) / 3600000000.0, 0.0) AS hours_to_answer,
       CAST(coalesce(len(CASE WHEN trim(q.Tags, '|') <> '' THEN string_split(trim(q.Tags, '|'), '|') END), 0) AS INTEGER) AS tag_rows
FROM q
JOIN posts a ON a.ArchiveVersion = q.ArchiveVersion AND a.Id = q.AcceptedAnswerId AND a.PostTypeId = 2
JOIN users u ON u.ArchiveVersion = a.ArchiveVersion AND u.Id = a.OwnerUserId
JOIN pairs p ON contains(q.Tags, '|' || p.tag2 || '|')
), rows AS (
    SELECT l.* FROM latency l, range(l.tag_rows) AS copies(i)
), stats AS (
    SELECT tag1, tag2, count(*) AS question_count, avg(hours_to_answer) AS avg_h,
           quantile_cont(hours_to_answer, 0.5) AS med_h, avg(reputation) AS avg_r,
           quantile_cont(reputation, 0.5) AS med_r,
           covar_pop(hours_to_answer, reputation)
             / nullif(stddev_pop(hours_to_answer) * stddev_pop(reputation), 0) AS corr
    FROM rows GROUP BY tag1, tag2 HAVING count(*) >= 5
)
SELECT tag1, tag2, question_count,
       round(avg_h::DECIMAL(38,12), 2)::DOUBLE AS avg_hours_to_answer,
       round(med_h::DECIMAL(38,12), 2)::DOUBLE AS median_hours_to_answer,
       round(avg_r::DECIMAL(38,12), 2)::DOUBLE AS avg_responder_reputation,
       round(med_r::DECIMAL(38,12), 2)::DOUBLE AS median_responder_reputation,
       round(corr::DECIMAL(38,12), 4)::DOUBLE AS time_reputation_correlation
FROM stats
ORDER BY question_count DESC, avg_h, tag2
