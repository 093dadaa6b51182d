WITH m AS (SELECT branch_id, member_pos,
                  CASE WHEN len(string_split(warehouse, ' - ')) >= 2
                       THEN string_split(warehouse, ' - ')[2] END AS name
           FROM locations WHERE kind = 'branch' AND branch_id IS NOT NULL)
SELECT branch_id,
       coalesce(max(name) FILTER (WHERE member_pos = 1), max(name) FILTER (WHERE member_pos = 0)) AS title,
       max(name) FILTER (WHERE member_pos = 0) AS file_name
FROM m GROUP BY branch_id
