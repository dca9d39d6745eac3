-- Every order of the filters applied to every document, one by one.
WITH words AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failures AS (
    SELECT w.doc_id, part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic, map {
        'A': len(words) < 100,
        'B': 100 * len(list_distinct(words)) < 80 * len(words),
        'C': 100 * len(regexp_extract_all(text, '[A-Z]')) > 10 * length(text),
        'D': regexp_matches(text, '[#$%&*|]'),
        'E': w.doc_id > min(w.doc_id) OVER (PARTITION BY text)
    } AS fails
    FROM words w LEFT JOIN labels l ON l.doc_id = w.doc_id
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f
), orders AS (
    SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
), steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step:step] AS f, filter_order[1:step - 1] AS earlier
    FROM orders, range(1, 6) AS s(step)
), outcomes AS (
    SELECT part, filter_order, step, f, good, toxic, fails[f] AS failing,
           len(list_filter(['A', 'B', 'C', 'D', 'E'], lambda x: contains(earlier, x) AND fails[x])) > 0 AS gone,
           len(list_filter(['A', 'B', 'C', 'D', 'E'], lambda x: fails[x])) = 1 AND fails[f] AS alone
    FROM failures, steps
), summed AS (
    SELECT part, filter_order, step, f,
           count(*) FILTER (NOT gone AND NOT failing) AS kept, count(*) FILTER (NOT gone AND failing) AS removed,
           count(*) FILTER (gone AND failing) AS redundant, count(*) FILTER (alone) AS unique_fails,
           count(*) FILTER (NOT gone AND failing AND good) AS good_lost, count(*) FILTER (NOT gone AND failing AND toxic) AS toxic_lost
    FROM outcomes GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, f))::BIGINT AS shapley
FROM summed
