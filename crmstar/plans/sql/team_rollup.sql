-- Open and won deals of every user and of all who report to them.
WITH RECURSIVE team(head, member) AS (
    SELECT id, id FROM crm_user
    UNION
    SELECT t.head, u.id FROM team t JOIN crm_user u ON u.managerid = t.member
), deals AS (
    SELECT ownerid, count(*) FILTER (NOT isclosed) AS od, sum(amount) FILTER (NOT isclosed) AS oa,
           count(*) FILTER (iswon) AS wd, sum(amount) FILTER (iswon) AS wa
    FROM crm_opportunity GROUP BY ownerid
)
SELECT head AS user_id, count(*) AS team_size, coalesce(sum(od), 0) AS open_deals, coalesce(sum(oa), 0) AS open_amount,
       coalesce(sum(wd), 0) AS won_deals, coalesce(sum(wa), 0) AS won_amount
FROM team LEFT JOIN deals ON ownerid = member GROUP BY head
