-- Known bots with creations that are not flagged as a bot's.
SELECT user_id, bool_or(list_contains(user_groups, 'bot') IS TRUE) AS in_bot_group,
       count(*) FILTER (user_is_bot) AS pages_as_bot, count(*) FILTER (NOT user_is_bot) AS pages_as_non_bot,
       count(*) FILTER (user_is_bot IS NULL) AS pages_without_flag
FROM (SELECT DISTINCT event_id, performer.* FROM page_events)
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING (in_bot_group OR pages_as_bot > 0) AND pages_as_bot < count(*)
