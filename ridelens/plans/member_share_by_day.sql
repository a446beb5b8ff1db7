WITH per_day AS (
    SELECT CAST(started_at AS DATE) AS date, count(*) AS rides,
           count(*) FILTER (WHERE member_casual = 'member') AS members,
           count(*) FILTER (WHERE member_casual = 'casual') AS casual
    FROM rides WHERE started_at IS NOT NULL GROUP BY 1
),
shares AS (
    SELECT *, CAST(members AS DOUBLE) / NULLIF(members + casual, 0) AS member_share FROM per_day
)
SELECT date, rides, members, casual, member_share,
       avg(member_share) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS member_share_7d
FROM shares
