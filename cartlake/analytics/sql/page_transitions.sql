SELECT from_page, to_page, count(*) AS transitions,
       transitions / sum(transitions) OVER (PARTITION BY from_page) AS share
FROM (
    SELECT page_viewed AS from_page,
           lead(page_viewed) OVER (PARTITION BY user_id, visit ORDER BY position) AS to_page
    FROM views_in_visits
)
GROUP BY from_page, to_page
