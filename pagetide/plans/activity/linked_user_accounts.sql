-- User ids under the lowest id that they can reach through shared names.
WITH RECURSIVE bearers AS (
    SELECT DISTINCT user_id, user_text FROM for_user
), reachable (user_id, other_id) AS (
    SELECT user_id, user_id FROM bearers
    UNION
    SELECT reachable.user_id, namesake.user_id
    FROM reachable
    JOIN bearers AS known ON known.user_id = reachable.other_id
    JOIN bearers AS namesake ON namesake.user_text = known.user_text
), members AS (
    SELECT user_id, min(other_id) AS group_id FROM reachable GROUP BY user_id
), sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS group_ids, count(DISTINCT user_text) AS group_names
    FROM members
    JOIN bearers USING (user_id)
    GROUP BY group_id
)
SELECT user_id, group_id, group_ids, group_names FROM members JOIN sizes USING (group_id)
