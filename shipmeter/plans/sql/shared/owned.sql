-- Each pull request once per distinct shown owner.
SELECT teamName, facts.*
FROM facts
JOIN (SELECT DISTINCT * FROM entries JOIN teams_to_show USING (teamName)) USING (repo)
