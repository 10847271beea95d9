WITH RECURSIVE
worded AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT doc_id, part,
           concat(if(len(words) < 50, 'A', ''),
                  if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails
    FROM worded
),
kind AS (
    SELECT part, fails, count(*) AS n,
           count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE quality = 1)) AS good,
           count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1)) AS toxic
    FROM judged
    GROUP BY part, fails
),
ordering(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter
    FROM ordering, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
),
trial AS (
    SELECT *, filter_order[step] AS letter,
           translate(fails, left(filter_order, step - 1), '') = fails AS arrives,
           contains(fails, letter) AS fails_here
    FROM kind, ordering, range(1, 6) AS steps(step)
    WHERE length(filter_order) = 5
),
counted AS (
    SELECT part, filter_order, step::INTEGER AS step,
           sum(if(arrives AND NOT fails_here, n, 0))::BIGINT AS kept,
           sum(if(arrives AND fails_here, n, 0))::BIGINT AS removed,
           sum(if(fails_here AND NOT arrives, n, 0))::BIGINT AS redundant,
           sum(if(fails = letter, n, 0))::BIGINT AS unique_fails,
           sum(if(arrives AND fails_here, good, 0))::BIGINT AS good_lost,
           sum(if(arrives AND fails_here, toxic, 0))::BIGINT AS toxic_lost,
           letter
    FROM trial
    GROUP BY ALL
)
SELECT * EXCLUDE letter, (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
       letter AS "filter"
FROM counted
